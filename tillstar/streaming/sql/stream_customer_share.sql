SELECT
    education,
    count(DISTINCT [customer_id]) AS customers,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM fact_sales
LEFT JOIN dim_socio USING (socio_id)
GROUP BY education
