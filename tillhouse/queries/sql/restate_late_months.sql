-- uses: sales, feed_sales
SELECT strftime(invoicedate, '%Y-%m') AS period,
       coalesce(sum(amount) FILTER (message_id IS NULL), 0)::DOUBLE AS revenue_before,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice) AS orders,
       CASE count(message_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'new' ELSE 'restated' END
           AS status
FROM (SELECT * FROM sales UNION ALL BY NAME SELECT * FROM feed_sales)
WHERE invoicedate IS NOT NULL
GROUP BY period
