SELECT fact_id, customer_id, education, employment_status, gender, age_group
FROM fact_sales
LEFT JOIN dim_socio USING (socio_id)
LEFT JOIN dim_demo USING (demo_id)
