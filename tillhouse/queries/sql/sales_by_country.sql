-- uses: sales, dim_customer
SELECT c.country, sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice) AS orders
FROM sales JOIN dim_customer AS c USING (customer_id)
GROUP BY ALL
