-- uses: segment_rules
WITH measures AS (
    SELECT o_custkey AS customer_id,
           (epoch_us(max(max(o_orderdate)) OVER ()) - epoch_us(max(o_orderdate))) // 86400000000 + 1
               AS recency,
           count(*) AS frequency, sum(o_totalprice::DECIMAL(38, 4))::DOUBLE AS monetary,
           count(*) OVER () - 1 AS gaps
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_totalprice > 0 AND isfinite(o_totalprice)
    GROUP BY o_custkey
    HAVING max(o_orderdate) IS NOT NULL
)
SELECT customer_id, recency, frequency, monetary, rfm_score, segment
FROM (
    SELECT *,
           6 - greatest(1, ceil(5 * (rank() OVER (ORDER BY recency) - 1) / gaps)) AS r,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY frequency, customer_id) - 1) / gaps)) AS f,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY monetary) - 1) / gaps)) AS m
    FROM measures
)
JOIN segment_rules USING (r, f, m)
