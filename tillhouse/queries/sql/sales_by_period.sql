-- Each dated sale under its customer's country and its month, its year and 'all'.
-- uses: dated_sales, dim_customer
SELECT c.country, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period,
       customer_id, invoice
FROM dated_sales JOIN dim_customer AS c USING (customer_id)
