-- uses: sales
WITH RECURSIVE codes AS (
    SELECT stockcode, sum(amount) AS value FROM sales WHERE stockcode IS NOT NULL GROUP BY stockcode
), wordings AS (
    SELECT stockcode, description
    FROM sales
    WHERE stockcode IS NOT NULL AND description IS NOT NULL
    GROUP BY stockcode, description
    QUALIFY count(*) * 10 >= sum(count(*)) OVER (PARTITION BY stockcode)
        AND trim(description, ' ') <> ''
), reached AS (
    SELECT stockcode, stockcode AS other FROM codes
    UNION
    SELECT reached.stockcode, b.stockcode
    FROM reached
    JOIN wordings AS a ON a.stockcode = other
    JOIN wordings AS b ON b.description = a.description
)
SELECT stockcode AS stock_code, family, count(*) OVER (PARTITION BY family) AS family_size,
       (sum(value) OVER (PARTITION BY family))::DOUBLE AS family_revenue
FROM codes
JOIN (SELECT stockcode, min(other) AS family FROM reached GROUP BY stockcode) USING (stockcode)
