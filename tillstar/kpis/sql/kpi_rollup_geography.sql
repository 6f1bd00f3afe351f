SELECT
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country,
    city,
    count(*) AS purchases,
    count(DISTINCT customer_id) AS customers,
    avg(spend_per_txn) AS avg_spend,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM fact_with_dim
GROUP BY ROLLUP (country, city)
