WITH tallies AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT unnest(['invoice', 'stockcode', 'description', 'quantity', 'invoicedate', 'price',
                       'customer_id', 'country']) AS column_name,
               unnest([invoice, stockcode, description, quantity::VARCHAR, invoicedate::VARCHAR,
                       (nullif(price, 'NaN') + 0.0)::VARCHAR,
                       (nullif(customer_id, 'NaN') + 0.0)::VARCHAR, country]) AS value
        FROM invoice_lines
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length,
       CASE WHEN is_text
            THEN coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT
       END AS padded
FROM (VALUES ('invoice', true), ('stockcode', true), ('description', true), ('quantity', false),
             ('invoicedate', false), ('price', false), ('customer_id', false), ('country', true))
    AS standard(column_name, is_text)
LEFT JOIN tallies USING (column_name)
GROUP BY column_name, is_text
