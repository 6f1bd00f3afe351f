SELECT 'dim_date' AS dimension, date_id AS member_id, to_json(d) AS content FROM dim_date d
UNION ALL SELECT 'dim_location', location_id, to_json(d) FROM dim_location d
UNION ALL SELECT 'dim_customer', customer_id, to_json(d) FROM dim_customer d
UNION ALL SELECT 'dim_product', product_id, to_json(d) FROM dim_product d
UNION ALL SELECT 'dim_discount', discount_id, to_json(d) FROM dim_discount d
UNION ALL SELECT 'dim_socio', socio_id, to_json(d) FROM dim_socio d
UNION ALL SELECT 'dim_demo', demo_id, to_json(d) FROM dim_demo d
