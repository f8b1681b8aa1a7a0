-- uses: typed_messages, feed_sales
SELECT r.message_id AS return_id, r.customer_id, r.stockcode AS stock_code,
       r.invoicedate AS returned_at, s.message_id AS sale_id, s.invoicedate AS sold_at
FROM (SELECT * FROM typed_messages WHERE quantity < 0) AS r
LEFT JOIN feed_sales AS s
    ON s.customer_id = r.customer_id AND s.stockcode = r.stockcode
   AND s.invoicedate BETWEEN r.invoicedate - INTERVAL 720 HOUR AND r.invoicedate
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY s.invoicedate DESC, s.message_id) = 1
