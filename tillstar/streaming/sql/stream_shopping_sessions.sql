WITH pauses AS (
    SELECT
        *,
        epoch_us(changed_at) - epoch_us(lag(changed_at) OVER timeline) > 30 * 60 * 1000000 AS breaks
    FROM inserted_purchases
    WHERE customer_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (breaks) OVER (PARTITION BY customer_id ORDER BY changed_at) AS session
    FROM pauses
)
SELECT
    customer_id,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) AS purchases,
    sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM numbered
GROUP BY customer_id, session
