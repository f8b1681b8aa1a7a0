-- uses: sales, returned_lines
SELECT stockcode AS stock_code,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate, sum(amount)::DOUBLE AS net_revenue
FROM (SELECT * FROM sales UNION ALL SELECT * FROM returned_lines)
WHERE stockcode IS NOT NULL
GROUP BY stockcode
