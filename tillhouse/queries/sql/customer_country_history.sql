-- uses: dated_sales
WITH daily AS (
    SELECT customer_id, day, country
    FROM dated_sales
    WHERE country IS NOT NULL
    GROUP BY customer_id, day, country
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY count(*) DESC, country) = 1
), moves AS (
    SELECT * FROM daily
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, (row_number() OVER by_day)::INT AS version, country, day AS valid_from,
       lead(day) OVER by_day AS valid_to
FROM moves
WINDOW by_day AS (PARTITION BY customer_id ORDER BY day)
