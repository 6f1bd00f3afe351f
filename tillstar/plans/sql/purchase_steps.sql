SELECT
    *,
    lag(product_id) OVER (PARTITION BY customer_id ORDER BY fact_id, product_id) AS previous_id
FROM (
    SELECT DISTINCT customer_id, fact_id, product_id
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
