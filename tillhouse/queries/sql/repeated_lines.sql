-- uses: sales
SELECT *, (copies - 1) * quantity * price AS surplus_revenue
FROM (SELECT * EXCLUDE (total_price, amount), count(*) AS copies FROM sales GROUP BY ALL)
WHERE copies > 1
