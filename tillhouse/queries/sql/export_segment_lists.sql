-- uses: customer_rfm
SELECT segment, customer_id, country, recency, frequency, monetary, rfm_score FROM customer_rfm
