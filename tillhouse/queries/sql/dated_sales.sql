-- uses: sales
SELECT *, invoicedate::DATE AS day, date_trunc('month', invoicedate)::DATE AS month
FROM sales
WHERE invoicedate IS NOT NULL
