SELECT coalesce(day_of_week::VARCHAR, 'None') AS label, avg(spend_per_txn) AS value
FROM fact_with_dim
GROUP BY day_of_week
