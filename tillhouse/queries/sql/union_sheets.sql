-- uses: normalize_headers
SELECT sheet_id, row_no,
       max(cell) FILTER (column_name = 'invoice') AS invoice,
       max(cell) FILTER (column_name = 'stockcode') AS stockcode,
       max(cell) FILTER (column_name = 'description') AS description,
       max(cell) FILTER (column_name = 'quantity') AS quantity,
       max(cell) FILTER (column_name = 'invoicedate') AS invoicedate,
       max(cell) FILTER (column_name = 'price') AS price,
       max(cell) FILTER (column_name = 'customer_id') AS customer_id,
       max(cell) FILTER (column_name = 'country') AS country
FROM (
    SELECT sheet_id, row_no, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
    FROM sheet_rows
    WHERE row_no > 1
)
LEFT JOIN (SELECT * FROM normalize_headers WHERE status = 'standard') USING (sheet_id, position)
WHERE trim(cell, ' ') <> ''
GROUP BY sheet_id, row_no
