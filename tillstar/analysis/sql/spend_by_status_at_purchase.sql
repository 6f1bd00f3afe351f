WITH statuses AS (
    SELECT
        year(day)::INT AS year,
        spend_per_txn,
        (
            SELECT CASE WHEN op <> 'D' THEN customer_status END
            FROM customer_changes c
            WHERE c.customer_id = p.customer_id AND epoch_us(changed_at) < epoch_us(day + 1)
            ORDER BY changed_at DESC, change_id DESC
            LIMIT 1
        ) AS status_at_purchase
    FROM dated_purchases p
    WHERE customer_id IS NOT NULL
)
SELECT year, status_at_purchase, count(*) AS purchases, avg(spend_per_txn) AS avg_spend
FROM statuses
GROUP BY ALL
