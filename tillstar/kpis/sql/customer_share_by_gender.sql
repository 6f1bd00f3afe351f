SELECT
    row_number() OVER (ORDER BY gender NULLS LAST)::INT AS position,
    gender,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM profiled_purchases
GROUP BY gender
