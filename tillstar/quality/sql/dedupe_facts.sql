SELECT min(fact_id) AS fact_id, * EXCLUDE (fact_id), count(*) AS copies
FROM fact_sales
GROUP BY ALL
