SELECT country, city, 100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM fact_with_dim
GROUP BY ALL
