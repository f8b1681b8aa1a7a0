-- uses: sales_by_country
SELECT * FROM sales_by_country ORDER BY revenue DESC, country NULLS LAST LIMIT 15
