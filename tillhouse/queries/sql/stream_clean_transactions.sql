-- uses: feed_sales
SELECT * EXCLUDE (arrived_at, amount) FROM feed_sales
