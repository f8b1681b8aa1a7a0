-- uses: rfm_measures, dim_customer, segment_rules
SELECT customer_id, country, recency, frequency, monetary, rfm_score, segment
FROM (
    SELECT *, greatest(count(*) OVER same - 1, 1) AS gaps,
           6 - greatest(1, ceil(5 * (rank() OVER (same ORDER BY recency) - 1) / gaps)) AS r,
           greatest(1, ceil(5 * (rank() OVER (same ORDER BY frequency, customer_id) - 1) / gaps))
               AS f,
           greatest(1, ceil(5 * (rank() OVER (same ORDER BY monetary) - 1) / gaps)) AS m
    FROM rfm_measures JOIN dim_customer USING (customer_id)
    WINDOW same AS (PARTITION BY country)
)
JOIN segment_rules USING (r, f, m)
