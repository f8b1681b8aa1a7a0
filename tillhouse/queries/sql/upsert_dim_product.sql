-- uses: dim_product
SELECT coalesce(k.product_id, (SELECT coalesce(max(product_id), 0) FROM known_products)
           + row_number() OVER (PARTITION BY k.product_id ORDER BY stock_code)) AS product_id,
       stock_code, coalesce(p.description, k.description) AS description,
       CASE WHEN k.product_id IS NULL THEN 'inserted'
            WHEN p.product_id IS NULL THEN 'kept'
            WHEN p.description = k.description THEN 'unchanged'
            ELSE 'updated' END AS action
FROM known_products AS k
FULL JOIN dim_product AS p USING (stock_code)
