WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fact_with_dim)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
),
counts AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_with_dim)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
)
SELECT
    column_name,
    (SELECT count(*) FROM fact_with_dim) AS row_count,
    (SELECT count(*) FROM fact_with_dim) - filled_rows AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n), 0) AS top_count
FROM filled
LEFT JOIN counts USING (column_name)
GROUP BY column_name, filled_rows
