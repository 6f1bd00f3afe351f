WITH kept AS (
    SELECT year, [category, discount_used] AS segment, spend_per_txn AS spend
    FROM fact_with_dim
    WHERE year IS NOT NULL AND spend_per_txn IS NOT NULL
),
yearly AS (SELECT year, avg(spend) AS mean FROM kept GROUP BY year),
segments AS (
    SELECT year, segment, avg(spend) AS m, count(*) / sum(count(*)) OVER (PARTITION BY year) AS w
    FROM kept
    GROUP BY year, segment
),
compared AS (
    SELECT
        coalesce(n.year, p.year + 1) AS year,
        coalesce(n.w, 0) AS w1, coalesce(p.w, 0) AS w0,
        coalesce(n.m, p.m) AS m1, coalesce(p.m, n.m) AS m0
    FROM segments n
    FULL JOIN segments p ON p.year = n.year - 1 AND p.segment IS NOT DISTINCT FROM n.segment
)
SELECT
    c.year,
    n.mean AS avg_spend,
    p.mean AS previous_avg_spend,
    sum((w1 - w0) * (m1 + m0) / 2) AS mix_effect,
    sum((m1 - m0) * (w1 + w0) / 2) AS rate_effect
FROM compared c
JOIN yearly n ON n.year = c.year
JOIN yearly p ON p.year = c.year - 1
GROUP BY ALL
