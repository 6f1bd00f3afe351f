SELECT 'dim_date' AS dimension, date_id AS member_id FROM fact_sales
UNION ALL SELECT 'dim_location', location_id FROM fact_sales
UNION ALL SELECT 'dim_customer', customer_id FROM fact_sales
UNION ALL SELECT 'dim_product', product_id FROM fact_sales
UNION ALL SELECT 'dim_discount', discount_id FROM fact_sales
UNION ALL SELECT 'dim_socio', socio_id FROM fact_sales
UNION ALL SELECT 'dim_demo', demo_id FROM fact_sales
