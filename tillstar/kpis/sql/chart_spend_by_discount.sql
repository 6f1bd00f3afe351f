SELECT coalesce(discount_used, 'None') AS label, avg(spend_per_txn) AS value
FROM fact_with_dim
GROUP BY discount_used
