-- uses: clean_transactions
SELECT * FROM clean_transactions ANTI JOIN invoice_revisions USING (invoice)
UNION ALL
SELECT invoice, stockcode, description, quantity, invoicedate, price, trunc(customer_id)::BIGINT,
       country, quantity * price
FROM (
    SELECT * FROM invoice_revisions
    QUALIFY rank() OVER (PARTITION BY invoice ORDER BY revised_at DESC, revision_id DESC) = 1
)
WHERE try_cast(customer_id AS BIGINT) IS NOT NULL AND quantity > 0
  AND price > 0 AND isfinite(price) AND invoice NOT LIKE 'C%'
