SELECT customer_status, avg(spend_per_txn) AS avg_spend
FROM fact_with_dim
GROUP BY ALL
