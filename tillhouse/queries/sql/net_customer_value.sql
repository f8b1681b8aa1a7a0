-- uses: scored_customers, returned_lines
WITH netted AS (
    SELECT *, coalesce(refund, 0)::DOUBLE AS returned,
           (monetary::DECIMAL(38, 4) - coalesce(refund, 0))::DOUBLE AS net_monetary
    FROM scored_customers
    LEFT JOIN (SELECT customer_id, -sum(amount) AS refund FROM returned_lines GROUP BY customer_id)
        USING (customer_id)
), rescored AS (
    SELECT *, greatest(1, ceil(5 * (rank() OVER (ORDER BY net_monetary) - 1) / gaps))::BIGINT
                  AS net_monetary_score
    FROM netted
)
SELECT customer_id, monetary, returned, net_monetary, net_monetary_score, c.segment,
       net.segment AS net_segment
FROM rescored AS c
JOIN segment_rules AS net ON net.r = c.r AND net.f = c.f AND net.m = net_monetary_score
