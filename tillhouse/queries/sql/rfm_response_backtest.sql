-- uses: dated_sales, segment_rules
WITH marked AS (
    SELECT *, invoicedate <= max(invoicedate) OVER () - INTERVAL 90 DAY AS is_past FROM dated_sales
),
measures AS (
    SELECT customer_id,
           (epoch_us(max(max(invoicedate)) OVER ()) - epoch_us(max(invoicedate))) // 86400000000 + 1
               AS recency,
           count(DISTINCT invoice) AS frequency, sum(amount)::DOUBLE AS monetary,
           greatest(count(*) OVER () - 1, 1) AS gaps
    FROM marked
    WHERE is_past
    GROUP BY customer_id
),
later AS (SELECT customer_id, sum(amount) AS spend FROM marked WHERE NOT is_past GROUP BY ALL)
SELECT rfm_score, segment, count(*) AS customers, count(spend) AS buyers,
       coalesce(sum(spend), 0)::DOUBLE AS revenue, count(spend) / count(*) AS response_rate,
       count(spend) / count(*) / nullif(sum(count(spend)) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM (
    SELECT *,
           6 - greatest(1, ceil(5 * (rank() OVER (ORDER BY recency) - 1) / gaps)) AS r,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY frequency, customer_id) - 1) / gaps)) AS f,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY monetary) - 1) / gaps)) AS m
    FROM measures
)
JOIN segment_rules USING (r, f, m)
LEFT JOIN later USING (customer_id)
GROUP BY rfm_score, segment
