WITH latest AS (
    SELECT *
    FROM fact_changes
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY change_id DESC) = 1
),
compared AS (
    SELECT
        n.fact_id,
        n.op = 'D' AS deleted,
        count(o.fact_id) AS old_rows,
        coalesce(max(n.revenue) FILTER (n.op <> 'D'), 0) - coalesce(sum(o.revenue), 0) AS delta,
        flatten([
            if(bool_or(o.date_id IS DISTINCT FROM n.date_id), ['date_id'], []),
            if(bool_or(o.location_id IS DISTINCT FROM n.location_id), ['location_id'], []),
            if(bool_or(o.customer_id IS DISTINCT FROM n.customer_id), ['customer_id'], []),
            if(bool_or(o.product_id IS DISTINCT FROM n.product_id), ['product_id'], []),
            if(bool_or(o.discount_id IS DISTINCT FROM n.discount_id), ['discount_id'], []),
            if(bool_or(o.socio_id IS DISTINCT FROM n.socio_id), ['socio_id'], []),
            if(bool_or(o.demo_id IS DISTINCT FROM n.demo_id), ['demo_id'], []),
            if(bool_or(o.quantity IS DISTINCT FROM n.quantity), ['quantity'], []),
            if(bool_or(o.revenue IS DISTINCT FROM n.revenue), ['revenue'], []),
            if(bool_or(o.spend_per_txn IS DISTINCT FROM n.spend_per_txn), ['spend_per_txn'], []),
            if(bool_or(o.views_before_purchase IS DISTINCT FROM n.views_before_purchase),
                ['views_before_purchase'], []),
            if(bool_or(o.discount_amount IS DISTINCT FROM n.discount_amount),
                ['discount_amount'], []),
            if(bool_or(o.visits IS DISTINCT FROM n.visits), ['visits'], []),
            if(bool_or(o.txns_by_membership IS DISTINCT FROM n.txns_by_membership),
                ['txns_by_membership'], []),
            if(bool_or(o.customers_by_demo IS DISTINCT FROM n.customers_by_demo),
                ['customers_by_demo'], []),
            if(bool_or(o.return_rate IS DISTINCT FROM n.return_rate), ['return_rate'], [])
        ]) AS differing
    FROM latest n
    LEFT JOIN fact_sales o ON o.fact_id = n.fact_id
    GROUP BY n.fact_id, n.op
)
SELECT
    fact_id,
    CASE
        WHEN deleted THEN 'removed' WHEN old_rows = 0 THEN 'added' ELSE 'changed'
    END AS change_type,
    if(change_type = 'changed', differing, []) AS changed_columns,
    old_rows,
    delta::DECIMAL(22, 2) AS revenue_delta
FROM compared
WHERE if(deleted, old_rows > 0, old_rows = 0 OR len(differing) > 0)
