-- Every invoice line with the list of the four cleaning rules' verdicts, true where it breaks one.
SELECT *, list_position(breaks, true) AS first_broken
FROM (
    SELECT *,
           [try_cast(customer_id AS BIGINT) IS NULL,
            (quantity > 0) IS NOT TRUE,
            (price > 0 AND isfinite(price)) IS NOT TRUE,
            (invoice LIKE 'C%') IS TRUE] AS breaks
    FROM invoice_lines
)
