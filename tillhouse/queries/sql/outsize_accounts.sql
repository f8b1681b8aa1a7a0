-- uses: rfm_measures
WITH RECURSIVE limits AS (
    SELECT 0 AS n, 'Infinity'::DOUBLE AS ceiling, true AS removes
    UNION ALL
    SELECT n + 1, avg(monetary) + 4 * stddev_pop(monetary),
           max(monetary) > avg(monetary) + 4 * stddev_pop(monetary)
    FROM limits JOIN rfm_measures ON monetary <= ceiling
    WHERE removes
    GROUP BY n
)
SELECT customer_id, monetary, min(n) AS removed_in_round, arg_min(ceiling, n) AS round_limit
FROM rfm_measures LEFT JOIN limits ON monetary > ceiling
GROUP BY customer_id, monetary
