WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (
        SELECT DISTINCT customer_id, product_id
        FROM fact_sales
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    )
    QUALIFY buyers >= 5
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS jaccard
FROM bought a
JOIN bought b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING jaccard >= 0.25
