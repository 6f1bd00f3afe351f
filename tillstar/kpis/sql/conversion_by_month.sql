SELECT
    row_number() OVER (ORDER BY year NULLS LAST, month NULLS LAST)::INT AS position,
    year,
    month,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent
FROM fact_with_dim
GROUP BY year, month
