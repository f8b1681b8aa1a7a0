-- uses: feed_sales
SELECT customer_id, invoicedate AS last_purchase, invoicedate + INTERVAL 720 HOUR AS lapsed_at,
       lead(invoicedate) OVER (PARTITION BY customer_id ORDER BY invoicedate) AS next_purchase
FROM (SELECT DISTINCT customer_id, invoicedate FROM feed_sales WHERE invoicedate IS NOT NULL)
QUALIFY coalesce(next_purchase, max(invoicedate) OVER ()) > lapsed_at
