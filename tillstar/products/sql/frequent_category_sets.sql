WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, category
    FROM fact_sales
    JOIN dim_product USING (product_id)
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
sets AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] AS categories FROM bought
    UNION ALL
    SELECT customer_id, list_append(categories, category)
    FROM sets
    JOIN bought USING (customer_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY 20 * count(*) OVER (PARTITION BY categories, category) >= (FROM everyone)
)
SELECT categories, count(*) AS customers, count(*) / (FROM everyone) AS support
FROM sets
WHERE len(categories) > 0
GROUP BY categories
