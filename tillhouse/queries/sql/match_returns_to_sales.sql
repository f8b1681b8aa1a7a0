-- uses: sales, returned_lines
SELECT r.invoice AS return_invoice, r.customer_id, r.stockcode AS stock_code,
       r.invoicedate AS returned_at, -r.quantity AS units, s.invoice AS sale_invoice,
       s.invoicedate AS sold_at, s.price AS sale_price
FROM (SELECT *, row_number() OVER () AS n FROM returned_lines) AS r
LEFT JOIN sales AS s
    ON s.customer_id = r.customer_id AND s.stockcode = r.stockcode
   AND s.invoicedate <= r.invoicedate
QUALIFY row_number() OVER (
    PARTITION BY n ORDER BY s.invoicedate DESC, s.invoice NULLS LAST, s.price
) = 1
