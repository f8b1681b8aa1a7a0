-- uses: sales, dim_customer, dim_product, dim_date, fact_rfm_customer
SELECT 'dim_customer' AS table_name, count(*) AS row_count, max(customer_id) AS max_id,
       NULL::DOUBLE AS revenue
FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), max(product_id), NULL FROM dim_product
UNION ALL SELECT 'dim_date', count(*), max(date_id), NULL FROM dim_date
UNION ALL
SELECT 'fact_order_line', count(*), nullif(count(*), 0), coalesce(sum(amount), 0)::DOUBLE FROM sales
UNION ALL
SELECT 'fact_rfm_customer', count(*), max(rfm_id),
       coalesce(sum(monetary::DECIMAL(38, 4)), 0)::DOUBLE
FROM fact_rfm_customer
