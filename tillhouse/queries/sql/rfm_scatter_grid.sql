-- uses: scored_customers
SELECT segment, recency // 30 * 30 AS recency_from,
       CASE WHEN frequency = 0 THEN 0 ELSE pow(2, floor(log2(frequency)))::BIGINT END
           AS frequency_from,
       count(*) AS customers, sum(monetary::DECIMAL(38, 4))::DOUBLE AS monetary,
       first(customer_id ORDER BY monetary DESC, customer_id) AS top_customer_id
FROM scored_customers
GROUP BY ALL
