-- uses: judged_lines
SELECT invoice, stockcode, description, quantity, invoicedate,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(customer_id) THEN customer_id END AS customer_id, country,
       ['no_customer', 'bad_quantity', 'bad_price', 'cancelled'][first_broken] AS reason
FROM judged_lines
WHERE first_broken IS NOT NULL
