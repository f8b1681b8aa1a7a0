-- uses: fact_rfm_customer, dim_customer
SELECT fact_rfm_customer.*, country FROM fact_rfm_customer JOIN dim_customer USING (customer_id)
