SELECT
    discount_used,
    customer_status,
    count(*) AS value_count,
    quantile_cont(spend_per_txn::DOUBLE, 0.25) AS p25,
    quantile_cont(spend_per_txn::DOUBLE, 0.5) AS p50,
    quantile_cont(spend_per_txn::DOUBLE, 0.75) AS p75,
    quantile_cont(spend_per_txn::DOUBLE, 0.99) AS p99
FROM fact_with_dim
WHERE spend_per_txn IS NOT NULL
GROUP BY ALL
