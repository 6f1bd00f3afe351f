SELECT *, NULL::BIGINT AS last_change_id
FROM fact_sales
WHERE fact_id NOT IN (SELECT fact_id FROM fact_changes)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, op, changed_at), change_id
FROM fact_changes
WHERE op <> 'D' AND change_id IN (SELECT max(change_id) FROM fact_changes GROUP BY fact_id)
