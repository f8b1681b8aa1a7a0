-- uses: sales_by_product
SELECT * FROM sales_by_product ORDER BY revenue DESC, description LIMIT 15
