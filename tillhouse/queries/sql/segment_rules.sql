-- The code and segment of all 125 score triples.
SELECT r, f, m, concat(r, f, m) AS rfm_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 4 AND f >= 3 THEN 'Loyal'
            WHEN r >= 4 THEN 'Recent'
            WHEN f >= 4 AND m >= 4 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Lost'
            ELSE 'Others' END AS segment
FROM (SELECT n // 25 + 1 AS r, n // 5 % 5 + 1 AS f, n % 5 + 1 AS m FROM range(125) AS triples(n))
