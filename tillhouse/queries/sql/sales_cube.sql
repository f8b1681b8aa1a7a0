-- uses: dated_sales, dim_customer, scored_customers
SELECT period, grouping(country) = 0 AS by_country, country, coalesce(segment, 'all') AS segment,
       sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
       count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers
FROM (
    SELECT customer_id, invoice, quantity, amount, c.country, segment,
           unnest([strftime(day, '%Y-%m'), concat(year(day), '-Q', quarter(day)),
                   year(day)::VARCHAR, 'all']) AS period
    FROM dated_sales
    JOIN dim_customer AS c USING (customer_id)
    JOIN scored_customers USING (customer_id)
) AS lines
GROUP BY period, CUBE (country, lines.segment)
