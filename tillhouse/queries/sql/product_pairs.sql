-- uses: invoice_codes
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.holding AS invoices_a,
       b.holding AS invoices_b, count(*) / a.holding AS confidence,
       count(*) * a.total / (a.holding * b.holding) AS lift
FROM invoice_codes AS a
JOIN invoice_codes AS b ON b.invoice = a.invoice AND b.code > a.code
GROUP BY a.code, b.code, a.holding, b.holding, a.total
HAVING count(*) >= 3
