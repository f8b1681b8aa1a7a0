-- uses: sales, dim_customer, rfm_measures
WITH raw AS (
    SELECT try_cast(trunc(customer_id) AS BIGINT) AS customer_id, invoicedate FROM invoice_lines
),
dormant AS (
    SELECT customer_id, true AS erased
    FROM raw
    GROUP BY customer_id
    HAVING max(invoicedate) < (SELECT max(invoicedate) - INTERVAL 365 DAY FROM sales)
),
held AS (
    SELECT 'raw_lines' AS table_name, customer_id FROM raw
    UNION ALL SELECT 'cleaned_transactions', customer_id FROM sales
    UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
    UNION ALL SELECT 'fact_order_line', customer_id FROM sales
    UNION ALL SELECT 'fact_rfm_customer', customer_id FROM rfm_measures
)
SELECT table_name, count(erased) AS rows_removed, count(*) - count(erased) AS rows_kept,
       count(DISTINCT customer_id) FILTER (erased IS NULL) AS customers_kept
FROM held LEFT JOIN dormant USING (customer_id)
GROUP BY table_name
