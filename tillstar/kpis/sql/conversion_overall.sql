WITH totals AS (SELECT count(*) AS n, nullif(sum(visits), 0) AS v FROM fact_with_dim)
SELECT
    100 * n / v AS conversion_rate_percent,
    ((sign(v) * ((20000 * n + abs(v)) // (2 * abs(v))))::BIGINT * 0.01)::VARCHAR || '%' AS display
FROM totals
