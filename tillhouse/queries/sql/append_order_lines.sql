-- uses: sales, feed_sales, dim_product, dim_date
WITH products AS (
    SELECT stock_code, product_id FROM dim_product
    UNION ALL
    SELECT stockcode, (SELECT count(*) FROM dim_product) + row_number() OVER (ORDER BY stockcode)
    FROM (
        SELECT stockcode FROM feed_sales WHERE stockcode IS NOT NULL AND description IS NOT NULL
        EXCEPT SELECT stock_code FROM dim_product
    )
), dates AS (
    SELECT full_date, date_id FROM dim_date
    UNION ALL
    SELECT day, (SELECT count(*) FROM dim_date) + row_number() OVER (ORDER BY day)
    FROM (
        SELECT invoicedate::DATE AS day FROM feed_sales WHERE invoicedate IS NOT NULL
        EXCEPT SELECT full_date FROM dim_date
    )
)
SELECT message_id,
       (SELECT count(*) FROM sales) + row_number() OVER (ORDER BY arrived_at, message_id)
           AS order_line_id,
       invoice AS invoice_no, customer_id, product_id, date_id AS invoice_date_id, quantity,
       price AS unit_price, total_price AS line_total
FROM feed_sales
LEFT JOIN products ON stock_code = stockcode
LEFT JOIN dates ON full_date = invoicedate::DATE
