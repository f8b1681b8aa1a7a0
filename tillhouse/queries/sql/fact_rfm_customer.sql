-- uses: scored_customers, dim_date
SELECT row_number() OVER (ORDER BY customer_id) AS rfm_id, customer_id,
       (SELECT date_id FROM dim_date WHERE full_date = DATE '2026-01-01') AS snapshot_date_id,
       recency, frequency, monetary, r AS recency_score, f AS frequency_score, m AS monetary_score,
       rfm_score, segment
FROM scored_customers
