SELECT
    'spend_by_discount' AS chart, NULL::VARCHAR AS series,
    coalesce(discount_used, 'None') AS label, avg(spend_per_txn) AS value
FROM fact_with_dim
GROUP BY discount_used
UNION ALL
SELECT 'conversion_by_year', year::VARCHAR, month::VARCHAR, 100 * count(*) / nullif(sum(visits), 0)
FROM fact_with_dim
WHERE year IS NOT NULL
GROUP BY year, month
UNION ALL
SELECT
    'share_by_education', NULL, education,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base)
FROM fact_with_dim
WHERE education IS NOT NULL AND (SELECT total FROM customer_base) IS NOT NULL
GROUP BY education
