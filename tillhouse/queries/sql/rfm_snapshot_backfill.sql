-- uses: dated_sales, segment_rules
WITH measures AS (
    SELECT snapshot_date, customer_id,
           (epoch_us(max(max(invoicedate)) OVER same) - epoch_us(max(invoicedate))) // 86400000000
               + 1 AS recency,
           count(DISTINCT invoice) AS frequency, sum(amount)::DOUBLE AS monetary,
           greatest(count(*) OVER same - 1, 1) AS gaps
    FROM dated_sales
    JOIN (SELECT DISTINCT last_day(day) AS snapshot_date FROM dated_sales) ON day <= snapshot_date
    GROUP BY snapshot_date, customer_id
    WINDOW same AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, customer_id, recency, frequency, monetary, rfm_score, segment
FROM (
    SELECT *,
           6 - greatest(1, ceil(5 * (rank() OVER (same ORDER BY recency) - 1) / gaps)) AS r,
           greatest(1, ceil(5 * (rank() OVER (same ORDER BY frequency, customer_id) - 1) / gaps))
               AS f,
           greatest(1, ceil(5 * (rank() OVER (same ORDER BY monetary) - 1) / gaps)) AS m
    FROM measures
    WINDOW same AS (PARTITION BY snapshot_date)
)
JOIN segment_rules USING (r, f, m)
