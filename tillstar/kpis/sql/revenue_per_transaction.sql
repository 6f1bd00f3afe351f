SELECT
    CASE grouping(discount_used, customer_status)
        WHEN 1 THEN 'discount_used' WHEN 2 THEN 'customer_status' ELSE 'overall'
    END AS breakdown,
    coalesce(discount_used, customer_status) AS group_label,
    count(*) AS transactions,
    sum(revenue)::DECIMAL(22, 2) AS total_revenue,
    sum(revenue)::DOUBLE / count(*) AS revenue_per_txn,
    avg(spend_per_txn) AS avg_spend
FROM fact_with_dim
GROUP BY GROUPING SETS ((), (discount_used), (customer_status))
