WITH totals AS (
    SELECT
        year,
        (sum(spend_per_txn) * 100)::HUGEINT AS cents,
        nullif(count(spend_per_txn), 0) AS m,
        count(*) AS n,
        nullif(sum(visits), 0) AS v
    FROM fact_with_dim
    GROUP BY year
)
SELECT
    year,
    ((sign(cents) * ((2 * abs(cents) + m) // (2 * m)))::BIGINT * 0.01)::VARCHAR AS avg_spend,
    ((sign(v) * ((20000 * n + abs(v)) // (2 * abs(v))))::BIGINT * 0.01)::VARCHAR || '%'
        AS conversion_rate
FROM totals
