-- uses: dated_sales
WITH members AS (
    SELECT customer_id, min(month) AS joined, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated_sales
    GROUP BY customer_id
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS customers, customers / cohort_size AS retention,
       sum(amount)::DOUBLE AS revenue
FROM dated_sales JOIN members USING (customer_id)
GROUP BY joined, month, cohort_size
