-- uses: segment_migration
WITH RECURSIVE names AS (
    SELECT DISTINCT segment FROM segment_rules
), chances AS (
    SELECT from_segment, to_segment,
           sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_segment) AS chance
    FROM segment_migration
    WHERE from_segment <> 'New'
    GROUP BY from_segment, to_segment
    UNION ALL
    SELECT segment, segment, (segment NOT IN (SELECT from_segment FROM segment_migration))::DOUBLE
    FROM names
), projected AS (
    SELECT 0 AS months_ahead, segment,
           (SELECT count(*) FROM rfm_snapshot_backfill AS s
            WHERE s.segment = names.segment
              AND snapshot_date = (SELECT max(snapshot_date) FROM segment_migration))::DOUBLE
               AS expected_customers
    FROM names
    WHERE EXISTS (SELECT * FROM segment_migration)
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * chance)
    FROM projected JOIN chances ON from_segment = segment
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_segment
)
SELECT * FROM projected WHERE months_ahead > 0
