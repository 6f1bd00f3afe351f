SELECT * FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
