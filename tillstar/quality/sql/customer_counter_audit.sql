WITH stored AS (SELECT customer_id, max(customer_txn_count) AS n FROM dim_customer GROUP BY ALL),
loaded AS (
    SELECT customer_id, count(DISTINCT fact_id) AS n
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    stored.customer_id IS NOT NULL AS in_dimension,
    stored.n AS stored_count,
    coalesce(loaded.n, 0) AS counted,
    counted - coalesce(stored.n, 0) AS difference
FROM stored
FULL JOIN loaded USING (customer_id)
WHERE difference <> 0
