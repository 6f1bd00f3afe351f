SELECT
    d.full_date,
    count(*) AS purchases,
    count(DISTINCT customer_id) AS active_customers,
    avg(spend_per_txn) AS avg_spend,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM (SELECT DISTINCT full_date FROM fact_with_dim) d
JOIN fact_with_dim p ON p.full_date BETWEEN d.full_date - 27 AND d.full_date
GROUP BY d.full_date
