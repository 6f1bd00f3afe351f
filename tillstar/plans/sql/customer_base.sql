SELECT nullif(count(DISTINCT customer_id), 0) AS total
FROM fact_sales
