-- uses: sales, feed_sales, scored_customers
WITH measures AS (
    SELECT customer_id,
           (epoch_us(max(max(invoicedate)) OVER ()) - epoch_us(max(invoicedate))) // 86400000000 + 1
               AS recency,
           count(DISTINCT invoice) AS frequency, sum(amount)::DOUBLE AS monetary,
           count(*) OVER () - 1 AS gaps
    FROM (SELECT * FROM sales UNION ALL BY NAME SELECT * FROM feed_sales)
    GROUP BY customer_id
    HAVING max(invoicedate) IS NOT NULL
)
SELECT customer_id, recency, frequency, monetary, rfm_score, segment, previous_segment
FROM (
    SELECT *,
           6 - greatest(1, ceil(5 * (rank() OVER (ORDER BY recency) - 1) / gaps)) AS r,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY frequency, customer_id) - 1) / gaps)) AS f,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY monetary) - 1) / gaps)) AS m
    FROM measures
)
JOIN segment_rules USING (r, f, m)
LEFT JOIN (SELECT customer_id, segment AS previous_segment FROM scored_customers)
    USING (customer_id)
