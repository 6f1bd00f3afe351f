WITH totals AS (
    SELECT (sum(spend_per_txn) * 100)::HUGEINT AS cents, nullif(count(spend_per_txn), 0) AS n
    FROM fact_with_dim
)
SELECT
    cents / n / 100 AS avg_spend_per_transaction,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::VARCHAR AS display
FROM totals
