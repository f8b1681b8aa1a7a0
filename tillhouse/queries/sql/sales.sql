-- uses: typed_lines
SELECT * FROM typed_lines WHERE quantity > 0 AND coalesce(invoice, '') NOT LIKE 'C%'
