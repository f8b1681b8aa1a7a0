-- uses: sales
SELECT kind, entity, label, count(*) AS lines, count(*) / sum(count(*)) OVER same AS share,
       row_number() OVER (same ORDER BY count(*) DESC, label) = 1 AS chosen
FROM (
    SELECT 'customer' AS kind, customer_id::VARCHAR AS entity, country AS label FROM sales
    UNION ALL
    SELECT 'product', stockcode, description FROM sales
)
WHERE entity IS NOT NULL AND label IS NOT NULL
GROUP BY kind, entity, label
WINDOW same AS (PARTITION BY kind, entity)
QUALIFY count(*) OVER same > 1
