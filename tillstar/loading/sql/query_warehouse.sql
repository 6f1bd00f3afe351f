WITH listed AS (
    SELECT category, count(DISTINCT product_code) AS codes FROM dim_product GROUP BY category
),
sold AS (
    SELECT
        category, count(DISTINCT product_code) AS codes, count(*) AS purchases,
        sum(revenue) AS revenue
    FROM fact_with_dim
    GROUP BY category
)
SELECT
    coalesce(listed.category, sold.category) AS category,
    coalesce(listed.codes, 0) AS listed_codes,
    coalesce(sold.codes, 0) AS sold_codes,
    coalesce(purchases, 0) AS purchases,
    revenue::DECIMAL(22, 2) AS total_revenue
FROM listed
FULL JOIN sold ON listed.category IS NOT DISTINCT FROM sold.category
