SELECT country, count(*) AS purchases, sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM fact_with_dim
GROUP BY ALL
