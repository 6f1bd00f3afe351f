SELECT
    row_number() OVER (ORDER BY age_group NULLS LAST)::INT AS position,
    age_group,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM profiled_purchases
GROUP BY age_group
