-- uses: dated_sales
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INT AS max_gap, (today - max(day))::INT AS days_silent,
       days_silent > max_gap AS overdue
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap,
           max(day) OVER () AS today
    FROM (SELECT DISTINCT customer_id, day FROM dated_sales)
)
GROUP BY customer_id, today
HAVING count(*) > 1
