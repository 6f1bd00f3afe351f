SELECT DISTINCT
    i.change_id AS insert_change_id,
    c.change_id AS correction_change_id,
    fact_id,
    c.op,
    i.changed_at AS inserted_at,
    c.changed_at AS corrected_at,
    (if(c.op = 'D', 0, coalesce(c.revenue, 0)) - coalesce(i.revenue, 0))::DECIMAL(22, 2)
        AS revenue_delta
FROM inserted_purchases i
JOIN fact_changes c USING (fact_id)
WHERE c.op IN ('U', 'D')
    AND c.change_id > i.change_id
    AND c.changed_at BETWEEN i.changed_at AND i.changed_at + INTERVAL 24 HOURS
