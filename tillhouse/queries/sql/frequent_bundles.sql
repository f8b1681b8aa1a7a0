-- uses: invoice_codes
WITH RECURSIVE occurrences AS (
    SELECT invoice, [code] AS codes, total FROM invoice_codes
    UNION ALL
    SELECT o.invoice, list_append(codes, code), o.total
    FROM occurrences AS o
    JOIN invoice_codes AS more ON more.invoice = o.invoice AND code > codes[-1]
    WHERE len(codes) < 4
    QUALIFY count(*) OVER (PARTITION BY codes, code) * 200 >= greatest(o.total, 5 * 200)
)
SELECT codes[1] AS code_1, codes[2] AS code_2, codes[3] AS code_3, codes[4] AS code_4,
       len(codes)::INT AS size, count(*) AS invoices, count(*) / total AS support
FROM occurrences
WHERE len(codes) > 1
GROUP BY codes, total
