SELECT
    year,
    category,
    row_number() OVER (PARTITION BY year, category ORDER BY sum(revenue) DESC, product_id)::INT
        AS position,
    product_id,
    count(*) AS purchases,
    sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM fact_sales
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_product USING (product_id)
WHERE product_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY year, category, product_id
QUALIFY position <= 10
