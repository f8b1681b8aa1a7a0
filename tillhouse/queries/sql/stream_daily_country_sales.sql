-- uses: feed_sales
SELECT invoicedate::DATE AS sale_date, country, count(*) AS lines,
       count(*) FILTER (arrived_at::DATE > invoicedate::DATE) AS late_lines,
       count(DISTINCT invoice) AS orders, sum(amount)::DOUBLE AS revenue
FROM feed_sales
WHERE invoicedate IS NOT NULL
GROUP BY ALL
