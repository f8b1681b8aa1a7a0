-- uses: judged_lines, dim_product
SELECT coalesce(strftime(invoicedate, '%Y-%m'), 'undated') AS period,
       coalesce(sum(amount), 0)::DOUBLE AS bronze_value,
       coalesce(sum(amount) FILTER (first_broken = 1), 0)::DOUBLE AS guest_value,
       coalesce(sum(amount) FILTER (first_broken > 1), 0)::DOUBLE AS rejected_value,
       coalesce(sum(amount) FILTER (first_broken IS NULL), 0)::DOUBLE AS fact_revenue,
       coalesce(sum(amount) FILTER (first_broken IS NULL AND product_id IS NOT NULL), 0)::DOUBLE
           AS product_revenue
FROM (
    SELECT *,
           CASE WHEN isfinite(price) THEN (quantity * price)::VARCHAR::DECIMAL(38, 4) END AS amount
    FROM judged_lines
)
LEFT JOIN dim_product ON stock_code = stockcode
GROUP BY ALL
