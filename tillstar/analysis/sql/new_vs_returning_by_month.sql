WITH typed AS (
    SELECT *, if(day = min(day) OVER (PARTITION BY customer_id), 'new', 'returning') AS buyer_type
    FROM dated_purchases
    WHERE customer_id IS NOT NULL
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    buyer_type,
    count(*) AS purchases,
    count(DISTINCT customer_id) AS customers,
    avg(spend_per_txn) AS avg_spend,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM typed
GROUP BY ALL
