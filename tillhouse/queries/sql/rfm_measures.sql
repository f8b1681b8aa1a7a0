-- uses: sales
SELECT customer_id, max(invoicedate) AS last_purchase,
       (epoch_us(max(max(invoicedate)) OVER ()) - epoch_us(max(invoicedate))) // 86400000000 + 1
           AS recency,
       count(DISTINCT invoice) AS frequency, sum(amount)::DOUBLE AS monetary
FROM sales
GROUP BY customer_id
HAVING max(invoicedate) IS NOT NULL
