SELECT category, sum(quantity)::BIGINT AS units
FROM fact_with_dim
GROUP BY ALL
