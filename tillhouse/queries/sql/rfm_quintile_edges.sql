-- uses: rfm_measures
SELECT measure, edge_no, edge,
       coalesce(edge = lag(edge) OVER (PARTITION BY measure ORDER BY edge_no), false) AS repeated
FROM (
    SELECT measure, edge_no::INT AS edge_no, edge_no * (len(sorted) - 1) AS fifths,
           sorted[fifths // 5 + 1] AS low, sorted[(fifths + 4) // 5 + 1] AS high,
           low + (high - low) * (fifths % 5) / 5 AS edge
    FROM (
        SELECT measure, list(value::DOUBLE ORDER BY value) AS sorted, unnest(range(6)) AS edge_no
        FROM (
            SELECT 'recency' AS measure, recency AS value FROM rfm_measures
            UNION ALL SELECT 'frequency', frequency FROM rfm_measures
            UNION ALL SELECT 'monetary', monetary FROM rfm_measures
        )
        GROUP BY measure
    )
)
