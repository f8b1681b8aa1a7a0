-- The line fact without its ids, whose order is open.
-- uses: sales, dim_product, dim_date
SELECT invoice AS invoice_no, customer_id, product_id, date_id AS invoice_date_id, quantity,
       price AS unit_price, total_price AS line_total
FROM sales
LEFT JOIN dim_product ON stock_code = stockcode
LEFT JOIN dim_date ON full_date = invoicedate::DATE
