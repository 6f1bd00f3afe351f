SELECT *
FROM fact_sales
JOIN (SELECT date_id, min(full_date) AS day FROM dim_date GROUP BY date_id) USING (date_id)
WHERE day IS NOT NULL
