-- uses: scored_customers
SELECT segment, count(*) AS count FROM scored_customers GROUP BY segment ORDER BY 2 DESC, 1
