SELECT
    year,
    month,
    count(*) AS row_count,
    count(DISTINCT fact_id) AS fact_count,
    sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM fact_with_dim
GROUP BY ALL
