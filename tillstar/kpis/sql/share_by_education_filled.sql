SELECT
    coalesce(p.education, 'Nepojasnjena izobrazba') AS education,
    p.education IS NULL AS is_filled,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM profiled_purchases p
GROUP BY p.education
