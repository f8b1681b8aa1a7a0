-- uses: rfm_measures
WITH ranked AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary DESC) AS place, count(*) OVER () AS n,
           sum(monetary::DECIMAL(38, 4)) OVER () AS total
    FROM rfm_measures
)
SELECT p::INT AS top_percent, count(*) AS customers,
       sum(monetary::DECIMAL(38, 4))::DOUBLE AS revenue,
       revenue / nullif(total::DOUBLE, 0) AS revenue_share, min(monetary) AS min_monetary
FROM ranked JOIN range(1, 101) AS percents(p) ON place <= (p * n + 99) // 100
GROUP BY p, total
