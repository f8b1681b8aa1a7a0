-- uses: dated_sales
WITH buyers AS (
    SELECT DISTINCT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS joined
    FROM dated_sales
), months AS (
    SELECT b.month, count(*) AS active, count(*) FILTER (b.month = b.joined) AS first_time,
           count(earlier.month) AS retained
    FROM buyers AS b
    LEFT JOIN buyers AS earlier
        ON earlier.customer_id = b.customer_id AND earlier.month = b.month - INTERVAL 1 MONTH
    GROUP BY b.month
)
SELECT strftime(m.month, '%Y-%m') AS period, m.active, m.first_time, m.retained,
       m.active - m.first_time - m.retained AS reactivated,
       coalesce(earlier.active, 0) - m.retained AS lapsed
FROM months AS m
LEFT JOIN months AS earlier ON earlier.month = m.month - INTERVAL 1 MONTH
