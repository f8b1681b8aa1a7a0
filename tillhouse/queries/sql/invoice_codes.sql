-- Each invoice's distinct stock codes, with the number of invoices that hold the code and in all.
-- uses: sales
SELECT *, count(*) OVER (PARTITION BY code) AS holding, count(DISTINCT invoice) OVER () AS total
FROM (
    SELECT DISTINCT invoice, stockcode AS code
    FROM sales
    WHERE invoice IS NOT NULL AND stockcode IS NOT NULL
)
