-- A value with k smaller ones among n lies above ceil(5k / (n - 1)) - 1 inner quintile edges.
-- uses: rfm_measures, segment_rules
SELECT *
FROM (
    SELECT *,
           6 - greatest(1, ceil(5 * (rank() OVER (ORDER BY recency) - 1) / gaps))::BIGINT AS r,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY frequency, customer_id) - 1) / gaps))::BIGINT
               AS f,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY monetary) - 1) / gaps))::BIGINT AS m
    FROM (SELECT *, greatest(count(*) OVER () - 1, 1) AS gaps FROM rfm_measures)
)
JOIN segment_rules USING (r, f, m)
