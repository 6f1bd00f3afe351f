WITH windowed AS (
    SELECT
        *,
        to_timestamp(21600 * (floor(epoch(changed_at) / 21600) - unnest([0, 1, 2, 3]))) AS start
    FROM inserted_purchases
    LEFT JOIN dim_discount USING (discount_id)
)
SELECT
    start AS window_start,
    discount_used,
    count(*) AS purchases,
    avg(spend_per_txn) AS avg_spend,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM windowed
GROUP BY ALL
