-- uses: customer_rfm, customer_kpis, segment_counts, rfm_points
-- uses: top_countries, top_products, sales_by_month, top_customers
SELECT report, row_count,
       CASE WHEN report <> 'segment_counts' THEN round(coalesce(total, 0), 4) END AS revenue
FROM (
    SELECT 'customer_rfm' AS report, count(*) AS row_count, fsum(monetary) AS total
    FROM customer_rfm
    UNION ALL SELECT 'customer_kpis', count(*), fsum(total_revenue) FROM customer_kpis
    UNION ALL SELECT 'segment_counts', count(*), NULL FROM segment_counts
    UNION ALL SELECT 'rfm_points', count(*), fsum(monetary) FROM rfm_points
    UNION ALL SELECT 'top_countries', count(*), fsum(revenue) FROM top_countries
    UNION ALL SELECT 'top_products', count(*), fsum(revenue) FROM top_products
    UNION ALL SELECT 'sales_by_month', count(*), fsum(revenue) FROM sales_by_month
    UNION ALL SELECT 'top_customers', count(*), fsum(monetary) FROM top_customers
)
