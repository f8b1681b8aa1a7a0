-- uses: sales
SELECT invoice, stockcode, invoicedate, customer_id, quantity, price, usual_price,
       CASE WHEN price > usual_price THEN 'high' ELSE 'low' END AS direction
FROM sales
JOIN (
    SELECT stockcode, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM sales
    GROUP BY stockcode
    HAVING count(*) >= 5
) USING (stockcode)
WHERE price > 5 * usual_price OR price * 5 < usual_price
