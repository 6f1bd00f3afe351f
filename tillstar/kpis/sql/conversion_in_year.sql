SELECT year, month, 100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM fact_with_dim
WHERE year = 2024
GROUP BY ALL
