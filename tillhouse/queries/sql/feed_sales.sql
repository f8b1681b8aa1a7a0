-- uses: typed_messages
SELECT * FROM typed_messages WHERE quantity > 0 AND coalesce(invoice, '') NOT LIKE 'C%'
