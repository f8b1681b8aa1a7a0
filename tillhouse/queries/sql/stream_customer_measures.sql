-- uses: feed_sales
SELECT customer_id, max(invoicedate) AS last_purchase, count(DISTINCT invoice) AS frequency,
       sum(amount)::DOUBLE AS monetary, first(country ORDER BY votes DESC, country) AS country
FROM (SELECT *, count(country) OVER (PARTITION BY customer_id, country) AS votes FROM feed_sales)
GROUP BY customer_id
