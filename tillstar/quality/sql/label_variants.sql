WITH labels AS (
    SELECT DISTINCT dimension, member_id, attribute, content ->> attribute AS label
    FROM (
        SELECT *, unnest([
            'country', 'city', 'customer_status', 'category', 'discount_used', 'education',
            'employment_status', 'gender', 'age_group'
        ]) AS attribute
        FROM dimension_members
    )
),
spellings AS (
    SELECT
        attribute, label, lower(trim(nfc_normalize(label), ' ')) AS normal_form,
        count(k.member_id) AS purchases
    FROM labels
    LEFT JOIN fact_keys k USING (dimension, member_id)
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    first(label) OVER (PARTITION BY attribute, normal_form ORDER BY purchases DESC, label)
        AS preferred_label
FROM spellings
QUALIFY count(*) OVER (PARTITION BY attribute, normal_form) > 1
