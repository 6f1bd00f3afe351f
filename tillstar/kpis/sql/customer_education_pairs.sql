SELECT DISTINCT customer_id, education
FROM profiled_purchases
