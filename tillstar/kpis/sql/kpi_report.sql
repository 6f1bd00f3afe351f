WITH labelled AS (
    SELECT 'overall' AS breakdown, NULL AS group_label, * FROM fact_with_dim
    UNION ALL SELECT 'discount_used', discount_used, * FROM fact_with_dim
    UNION ALL SELECT 'customer_status', customer_status, * FROM fact_with_dim
    UNION ALL
    SELECT
        'year_month', coalesce(year::VARCHAR, 'None') || '-' || coalesce(month::VARCHAR, 'None'), *
    FROM fact_with_dim
),
figures AS (
    SELECT
        breakdown, group_label, avg(spend_per_txn) AS spend,
        100 * count(*) / nullif(sum(visits), 0) AS rate
    FROM labelled
    GROUP BY ALL
    UNION ALL
    SELECT 'overall', NULL, NULL, NULL WHERE NOT EXISTS (FROM fact_sales)
)
SELECT 'avg_spend' AS kpi, breakdown, group_label, spend AS value
FROM figures
WHERE breakdown <> 'year_month'
UNION ALL
SELECT 'conversion_rate', breakdown, group_label, rate
FROM figures
WHERE breakdown <> 'customer_status'
UNION ALL
SELECT 'total_customers', 'overall', NULL, coalesce(total, 0)
FROM customer_base
UNION ALL
SELECT
    'customer_share', 'education', education,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base)
FROM fact_with_dim
GROUP BY education
