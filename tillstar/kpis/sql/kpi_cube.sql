SELECT
    year,
    month,
    discount_used,
    customer_status,
    grouping(year, month, discount_used, customer_status) AS grouping_id,
    count(*) AS purchases,
    avg(spend_per_txn) AS avg_spend,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM fact_with_dim
GROUP BY CUBE (year, month, discount_used, customer_status)
HAVING count(*) > 0
