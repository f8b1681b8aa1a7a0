-- uses: customer_rfm
SELECT recency, frequency, monetary, segment, customer_id, rfm_score, country FROM customer_rfm
