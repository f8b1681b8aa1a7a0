-- uses: sales
SELECT year(invoicedate)::INT AS year, month(invoicedate)::INT AS month,
       sum(amount)::DOUBLE AS revenue, strftime(invoicedate, '%Y-%m') AS period
FROM sales
WHERE invoicedate IS NOT NULL
GROUP BY ALL
ORDER BY period
