WITH ids AS (SELECT DISTINCT dimension, member_id FROM dimension_members),
sides AS (
    SELECT dimension, k.dimension IS NOT NULL AS is_fact, k.member_id AS used, i.member_id AS listed
    FROM fact_keys k
    FULL JOIN ids i USING (dimension, member_id)
)
SELECT
    dimension,
    count(*) FILTER (is_fact AND used IS NULL) AS null_rows,
    count(used) FILTER (listed IS NULL) AS orphan_rows,
    count(used) FILTER (listed IS NOT NULL) AS matched_rows,
    count(DISTINCT used) FILTER (listed IS NULL) AS orphan_ids,
    count(listed) FILTER (NOT is_fact) AS unused_ids
FROM unnest([
    'dim_date', 'dim_location', 'dim_customer', 'dim_product', 'dim_discount', 'dim_socio',
    'dim_demo'
]) AS names (dimension)
LEFT JOIN sides USING (dimension)
GROUP BY dimension
