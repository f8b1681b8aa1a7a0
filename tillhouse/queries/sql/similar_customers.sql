-- uses: sales
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, stockcode FROM sales WHERE stockcode IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a
JOIN sets AS b ON b.stockcode = a.stockcode AND b.customer_id > a.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
HAVING jaccard >= 0.5
