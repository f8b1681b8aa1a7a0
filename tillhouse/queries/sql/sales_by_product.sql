-- uses: sales, dim_product
SELECT p.description, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
FROM sales JOIN dim_product AS p ON stock_code = stockcode
GROUP BY ALL
