SELECT * FROM fact_with_dim
