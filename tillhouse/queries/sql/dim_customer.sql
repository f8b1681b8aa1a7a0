-- uses: sales
SELECT customer_id, country
FROM sales
GROUP BY customer_id, country
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(country) DESC, country) = 1
