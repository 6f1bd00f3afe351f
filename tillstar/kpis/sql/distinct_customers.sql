SELECT count(DISTINCT customer_id) AS total_customers
FROM fact_sales
