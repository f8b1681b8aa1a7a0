-- uses: rfm_snapshot_backfill
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS n FROM rfm_snapshot_backfill
)
SELECT later.snapshot_date, coalesce(earlier.segment, 'New') AS from_segment,
       later.segment AS to_segment, count(*) AS customers,
       sum(later.monetary::DECIMAL(38, 4))::DOUBLE AS monetary
FROM numbered AS later
LEFT JOIN numbered AS earlier ON earlier.customer_id = later.customer_id AND earlier.n = later.n - 1
GROUP BY ALL
