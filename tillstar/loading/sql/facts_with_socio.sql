SELECT * FROM fact_sales LEFT JOIN dim_socio USING (socio_id)
