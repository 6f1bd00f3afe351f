SELECT * FROM fact_sales LEFT JOIN dim_location USING (location_id)
