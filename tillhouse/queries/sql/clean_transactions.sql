-- uses: sales
SELECT * EXCLUDE (amount) FROM sales
