SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS purchases,
    count(*) FILTER (delay > 7) AS late_purchases,
    max(delay)::INT AS max_delay_days
FROM (SELECT day, max(day) OVER (ORDER BY fact_id) - day AS delay FROM dated_purchases)
GROUP BY ALL
