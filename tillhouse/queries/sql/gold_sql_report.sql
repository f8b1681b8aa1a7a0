-- uses: dated_sales, scored_customers, dim_product
SELECT year(day)::INT AS year, quarter(day)::INT AS quarter, segment,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS orders,
       count(DISTINCT product_id) AS products, sum(amount)::DOUBLE AS revenue
FROM dated_sales
JOIN scored_customers USING (customer_id)
LEFT JOIN dim_product ON stock_code = stockcode
GROUP BY ALL
