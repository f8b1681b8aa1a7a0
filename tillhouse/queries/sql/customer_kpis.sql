-- uses: rfm_measures
SELECT count(*) AS customers, coalesce(sum(monetary::DECIMAL(38, 4)), 0)::DOUBLE AS total_revenue,
       total_revenue / nullif(customers, 0) AS avg_monetary, avg(frequency) AS avg_frequency
FROM rfm_measures
