-- uses: merge_invoice_revisions, customer_rfm, segment_rules
WITH measures AS (
    SELECT customer_id,
           (epoch_us(max(max(invoicedate)) OVER ()) - epoch_us(max(invoicedate))) // 86400000000 + 1
               AS recency,
           count(DISTINCT invoice) AS frequency,
           sum(total_price::VARCHAR::DECIMAL(38, 4))::DOUBLE AS monetary,
           count(*) OVER () - 1 AS gaps
    FROM merge_invoice_revisions
    GROUP BY customer_id
    HAVING max(invoicedate) IS NOT NULL
),
countries AS (
    SELECT customer_id, country
    FROM merge_invoice_revisions
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(country) DESC, country) = 1
),
revised AS (
    SELECT *
    FROM (
        SELECT *,
               6 - greatest(1, ceil(5 * (rank() OVER (ORDER BY recency) - 1) / gaps)) AS r,
               greatest(1, ceil(5 * (rank() OVER (ORDER BY frequency, customer_id) - 1) / gaps))
                   AS f,
               greatest(1, ceil(5 * (rank() OVER (ORDER BY monetary) - 1) / gaps)) AS m
        FROM measures
    )
    JOIN segment_rules USING (r, f, m)
    JOIN countries USING (customer_id)
)
SELECT customer_id,
       CASE WHEN was.segment IS NULL THEN 'added' WHEN now.segment IS NULL THEN 'removed'
            ELSE 'updated' END AS change,
       now.country, now.recency, now.frequency, now.monetary, now.rfm_score, now.segment,
       was.segment AS previous_segment
FROM revised AS now FULL JOIN customer_rfm AS was USING (customer_id)
WHERE (now.country, now.recency, now.frequency, now.monetary, now.rfm_score)
      IS DISTINCT FROM (was.country, was.recency, was.frequency, was.monetary, was.rfm_score)
