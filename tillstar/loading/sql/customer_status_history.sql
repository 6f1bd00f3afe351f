WITH kept AS (
    SELECT customer_id, changed_at, CASE WHEN op <> 'D' THEN [customer_status] END AS state
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT *
    FROM kept
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at)::INT AS version,
    state[1] AS customer_status,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE state IS NOT NULL
