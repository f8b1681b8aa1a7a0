-- uses: scored_customers
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
       sum(monetary::DECIMAL(38, 4))::DOUBLE AS revenue,
       fsum(monetary) / nullif(sum(fsum(monetary)) OVER (), 0) AS revenue_share,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       median(monetary) AS median_monetary
FROM scored_customers
GROUP BY segment
