WITH changed AS (
    SELECT *
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
)
SELECT customer_id, customer_status, customer_txn_count, 'change' AS origin
FROM changed
WHERE op <> 'D'
UNION ALL
SELECT customer_id, NULL, NULL, 'deleted'
FROM changed
WHERE op = 'D'
UNION ALL
SELECT customer_id, customer_status, customer_txn_count, 'snapshot'
FROM dim_customer ANTI JOIN changed USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_txn_count DESC NULLS LAST, customer_status NULLS LAST
) = 1
UNION ALL
SELECT DISTINCT customer_id, NULL, NULL, 'inferred'
FROM fact_sales ANTI JOIN changed USING (customer_id) ANTI JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL
