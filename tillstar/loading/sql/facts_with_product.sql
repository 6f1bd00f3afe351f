SELECT * FROM fact_sales LEFT JOIN dim_product USING (product_id)
