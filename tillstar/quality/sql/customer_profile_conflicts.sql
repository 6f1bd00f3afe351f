SELECT
    attribute,
    customer_id,
    count(DISTINCT [label])::INT AS group_count,
    list(DISTINCT label ORDER BY label) FILTER (label IS NOT NULL) AS labels,
    first(label ORDER BY fact_id DESC, label) FILTER (label IS NOT NULL) AS latest_label
FROM profiled_purchases
UNPIVOT INCLUDE NULLS (label FOR attribute IN (education, gender, age_group))
WHERE customer_id IS NOT NULL
GROUP BY attribute, customer_id
HAVING group_count > 1
