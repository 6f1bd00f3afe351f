WITH months AS (
    SELECT
        year, month, count(*) AS n, sum(visits) AS v,
        100 * count(*) / nullif(sum(visits), 0) AS rate,
        year::BIGINT * 12 + month AS number
    FROM fact_with_dim
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY year, month
)
SELECT
    year,
    month,
    rate AS conv_rate_percent,
    (SELECT rate FROM months e WHERE e.number = m.number - 1) AS previous_month_rate,
    (SELECT rate FROM months e WHERE e.number = m.number - 12) AS previous_year_rate,
    (
        SELECT 100 * sum(n) / nullif(sum(v), 0)
        FROM months e
        WHERE e.year = m.year AND e.month <= m.month
    ) AS year_to_date_rate
FROM months m
