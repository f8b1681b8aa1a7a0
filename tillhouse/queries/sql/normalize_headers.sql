SELECT *,
       CASE WHEN coalesce(column_name, '') = '' THEN 'blank'
            WHEN position > min(position) OVER (PARTITION BY sheet_id, column_name) THEN 'duplicate'
            WHEN column_name IN ('invoice', 'stockcode', 'description', 'quantity', 'invoicedate',
                                 'price', 'customer_id', 'country') THEN 'standard'
            ELSE 'extra' END AS status
FROM (
    SELECT *,
           replace(lower(regexp_replace(header, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')),
                   ' ', '_') AS column_name
    FROM (
        SELECT sheet_id, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS header
        FROM sheet_rows
        WHERE row_no = 1
    )
)
