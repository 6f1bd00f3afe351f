WITH customers AS (
    SELECT
        customer_id,
        (max(max(day)) OVER () - max(day))::INT AS recency_days,
        count(DISTINCT day) AS frequency,
        coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS monetary
    FROM dated_purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
