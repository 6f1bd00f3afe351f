SELECT
    row_number() OVER (ORDER BY employment_status NULLS LAST)::INT AS position,
    employment_status,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM profiled_purchases
GROUP BY employment_status
