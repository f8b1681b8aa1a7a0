-- uses: feed_sales, scored_customers
SELECT customer_id, segment, min(invoicedate) AS returned_at,
       (epoch_us(min(invoicedate)) - epoch_us(last_purchase)) // 86400000000 AS days_away,
       sum(amount)::DOUBLE AS revenue
FROM feed_sales JOIN scored_customers USING (customer_id)
WHERE segment IN ('At Risk', 'Lost') AND invoicedate > last_purchase
GROUP BY customer_id, segment, last_purchase
