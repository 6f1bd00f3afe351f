SELECT
    coalesce(p.age_group, 'Unknown') AS age_group,
    p.age_group IS NULL AS is_filled,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM profiled_purchases p
GROUP BY p.age_group
