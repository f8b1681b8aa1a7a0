-- uses: dated_sales
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_date
    FROM dated_sales
), series AS (
    SELECT sale_date, coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN dated_sales ON day = sale_date
    GROUP BY sale_date
)
SELECT sale_date, amount::DOUBLE AS revenue,
       (sum(amount) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
       (sum(amount) OVER (ORDER BY sale_date))::DOUBLE AS revenue_to_date,
       (lag(amount, 364) OVER (ORDER BY sale_date))::DOUBLE AS revenue_year_ago,
       (SELECT count(DISTINCT customer_id) FROM dated_sales
        WHERE day BETWEEN sale_date - 29 AND sale_date) AS customers_30d
FROM series
