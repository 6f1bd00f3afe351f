SELECT DISTINCT year
FROM fact_with_dim
