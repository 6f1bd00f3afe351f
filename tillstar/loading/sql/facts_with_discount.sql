SELECT * FROM fact_sales LEFT JOIN dim_discount USING (discount_id)
