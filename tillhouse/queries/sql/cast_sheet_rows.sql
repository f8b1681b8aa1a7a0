-- uses: union_sheets
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(quantity, ' *-?\d{1,15}(\.0+)? *')
                THEN quantity::DOUBLE::BIGINT END AS units,
           CASE WHEN regexp_full_match(invoicedate,
                                       ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2} *')
                 AND trim(invoicedate) NOT LIKE '0000%'
                THEN try_cast(trim(invoicedate) AS TIMESTAMP) END AS sold_at,
           CASE WHEN regexp_full_match(price, ' *-?\d{1,15}(\.\d+)? *')
                THEN price::DOUBLE END AS unit_price,
           CASE WHEN regexp_full_match(customer_id, ' *-?\d{1,15}(\.\d+)? *')
                THEN split_part(customer_id, '.', 1)::BIGINT END AS account
    FROM union_sheets
)
SELECT sheet_id, row_no, invoice, stockcode, description, units AS quantity, sold_at AS invoicedate,
       unit_price AS price, account AS customer_id, country,
       nullif(concat_ws(',',
           CASE WHEN units IS NULL AND parsed.quantity IS NOT NULL THEN 'quantity' END,
           CASE WHEN sold_at IS NULL AND parsed.invoicedate IS NOT NULL THEN 'invoicedate' END,
           CASE WHEN unit_price IS NULL AND parsed.price IS NOT NULL THEN 'price' END,
           CASE WHEN account IS NULL AND parsed.customer_id IS NOT NULL THEN 'customer_id' END
       ), '') AS bad_columns
FROM parsed
