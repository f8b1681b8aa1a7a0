-- uses: scored_customers, dim_product
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY sum(amount) DESC, p.description))::INT
           AS rank,
       p.description, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS buyers
FROM sales
JOIN scored_customers USING (customer_id)
JOIN dim_product AS p ON stock_code = stockcode
GROUP BY segment, p.description
QUALIFY rank <= 15
