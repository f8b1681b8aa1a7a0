-- uses: sales
SELECT stock_code, units, value::DOUBLE AS revenue, rank,
       running::DOUBLE / nullif(total::DOUBLE, 0) AS cumulative_share,
       CASE WHEN (running - value) * 100 < total * 80 THEN 'A'
            WHEN (running - value) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT stockcode AS stock_code, sum(quantity)::BIGINT AS units, sum(amount) AS value,
           row_number() OVER best_first AS rank, sum(sum(amount)) OVER best_first AS running,
           sum(sum(amount)) OVER () AS total
    FROM sales
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
    WINDOW best_first AS (ORDER BY sum(amount) DESC, stockcode)
)
