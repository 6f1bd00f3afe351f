SELECT year::VARCHAR AS series, month, 100 * count(*) / nullif(sum(visits), 0) AS value
FROM fact_with_dim
WHERE year IS NOT NULL
GROUP BY year, month
