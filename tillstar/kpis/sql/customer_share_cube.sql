SELECT
    education,
    gender,
    age_group,
    grouping(education, gender, age_group) AS grouping_id,
    count(DISTINCT [customer_id]) AS customers,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS pct_of_customers
FROM profiled_purchases
GROUP BY CUBE (education, gender, age_group)
HAVING count(*) > 0
