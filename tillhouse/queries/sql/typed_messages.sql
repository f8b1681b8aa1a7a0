-- Feed messages, each once, that have a customer and a price.
SELECT DISTINCT * REPLACE (try_cast(trunc(customer_id) AS BIGINT) AS customer_id),
       quantity * price AS total_price,
       (quantity * price)::VARCHAR::DECIMAL(38, 4) AS amount
FROM line_feed
WHERE try_cast(customer_id AS BIGINT) IS NOT NULL AND price > 0 AND isfinite(price)
