WITH customers AS (
    SELECT customer_id, sum(revenue)::DECIMAL(22, 2) AS total_revenue
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(revenue) > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS position,
        sum(total_revenue) OVER largest_first AS held,
        sum(total_revenue) OVER () AS everything
    FROM customers
    WINDOW largest_first AS (ORDER BY total_revenue DESC, customer_id)
)
SELECT
    customer_id,
    total_revenue,
    position,
    100 * held::DOUBLE / everything::DOUBLE AS cumulative_percent,
    CASE
        WHEN 100 * (held - total_revenue) < 80 * everything THEN 'A'
        WHEN 100 * (held - total_revenue) < 95 * everything THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
