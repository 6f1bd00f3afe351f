SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_discount', count(*) FROM dim_discount
UNION ALL SELECT 'dim_socio', count(*) FROM dim_socio
UNION ALL SELECT 'dim_demo', count(*) FROM dim_demo
