-- uses: customer_rfm
SELECT customer_id, country, recency, frequency, monetary, rfm_score, segment
FROM customer_rfm
ORDER BY monetary DESC, customer_id
LIMIT 20
