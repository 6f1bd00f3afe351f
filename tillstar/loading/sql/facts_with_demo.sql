SELECT * FROM fact_sales LEFT JOIN dim_demo USING (demo_id)
