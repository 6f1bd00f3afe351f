SELECT
    year,
    month,
    count(*) AS purchases,
    avg(spend_per_txn) AS avg_spend,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM merged_facts
LEFT JOIN dim_date USING (date_id)
GROUP BY ALL
