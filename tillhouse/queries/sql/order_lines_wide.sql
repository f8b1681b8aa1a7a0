-- uses: keyed_order_lines, dim_customer
SELECT invoice_no, customer_id, country, stock_code, description, full_date, year, quarter, month,
       quantity, unit_price, line_total
FROM keyed_order_lines
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_date ON date_id = invoice_date_id
