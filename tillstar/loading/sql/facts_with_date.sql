SELECT * FROM fact_sales LEFT JOIN dim_date USING (date_id)
