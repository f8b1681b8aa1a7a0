-- uses: sales
SELECT period, count(*) AS baskets, sum(value)::DOUBLE / count(*) AS avg_value,
       quantile_cont(value::DOUBLE, 0.5) AS median_value,
       quantile_cont(value::DOUBLE, 0.9) AS p90_value, avg(products) AS avg_products
FROM (
    SELECT strftime(min(invoicedate), '%Y-%m') AS period, sum(amount) AS value,
           count(DISTINCT stockcode) AS products
    FROM sales
    WHERE invoice IS NOT NULL
    GROUP BY customer_id, invoice
)
WHERE period IS NOT NULL
GROUP BY period
