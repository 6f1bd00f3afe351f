SELECT
    education AS label,
    100 * count(DISTINCT [customer_id]) / (SELECT total FROM customer_base) AS value
FROM profiled_purchases
WHERE education IS NOT NULL AND (SELECT total FROM customer_base) IS NOT NULL
GROUP BY education
