WITH labels AS (
    SELECT DISTINCT dimension, member_id, attribute, content ->> attribute AS label
    FROM (
        SELECT *, unnest([
            'customer_status', 'discount_used', 'education', 'employment_status', 'gender',
            'age_group'
        ]) AS attribute
        FROM dimension_members
    )
),
spellings AS (
    SELECT attribute, label, first(label) OVER (
        PARTITION BY attribute, lower(trim(nfc_normalize(label), ' '))
        ORDER BY count(k.member_id) DESC, label
    ) AS preferred
    FROM labels
    LEFT JOIN fact_keys k USING (dimension, member_id)
    GROUP BY attribute, label
),
clean_customer AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (
        SELECT * REPLACE (
            (SELECT preferred FROM spellings WHERE attribute = 'customer_status' AND label = customer_status)
                AS customer_status
        )
        FROM dim_customer
    )
    ORDER BY customer_status DESC NULLS LAST, customer_txn_count DESC NULLS LAST
),
clean_discount AS (
    SELECT DISTINCT ON (discount_id) *
    FROM (
        SELECT * REPLACE (
            (SELECT preferred FROM spellings WHERE attribute = 'discount_used' AND label = discount_used)
                AS discount_used
        )
        FROM dim_discount
    )
    ORDER BY discount_used DESC NULLS LAST
),
clean_socio AS (
    SELECT DISTINCT ON (socio_id) *
    FROM (
        SELECT * REPLACE (
            (SELECT preferred FROM spellings WHERE attribute = 'education' AND label = education)
                AS education,
            (SELECT preferred FROM spellings WHERE attribute = 'employment_status' AND label = employment_status)
                AS employment_status
        )
        FROM dim_socio
    )
    ORDER BY education DESC NULLS LAST, employment_status DESC NULLS LAST
),
clean_demo AS (
    SELECT DISTINCT ON (demo_id) *
    FROM (
        SELECT * REPLACE (
            (SELECT preferred FROM spellings WHERE attribute = 'gender' AND label = gender)
                AS gender,
            (SELECT preferred FROM spellings WHERE attribute = 'age_group' AND label = age_group)
                AS age_group
        )
        FROM dim_demo
    )
    ORDER BY gender DESC NULLS LAST, age_group DESC NULLS LAST
),
stages AS (
    SELECT 'raw' AS stage, * FROM fact_with_dim
    UNION ALL BY NAME
    SELECT 'clean' AS stage, *
    FROM (SELECT DISTINCT * EXCLUDE (fact_id) FROM fact_sales)
    LEFT JOIN clean_customer USING (customer_id)
    LEFT JOIN clean_discount USING (discount_id)
    LEFT JOIN clean_socio USING (socio_id)
    LEFT JOIN clean_demo USING (demo_id)
)
SELECT
    stage, attribute, label, count(*) AS purchases, avg(spend_per_txn) AS avg_spend,
    100.0 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent,
    100.0 * count(DISTINCT [customer_id]) / nullif(max(known), 0) AS pct_of_customers
FROM (
    SELECT
        stage, customer_id, spend_per_txn, visits,
        count(DISTINCT customer_id) OVER (PARTITION BY stage) AS known,
        unnest(['discount_used', 'customer_status', 'education', 'gender', 'age_group'])
            AS attribute,
        unnest([discount_used, customer_status, education, gender, age_group]) AS label
    FROM stages
)
GROUP BY stage, attribute, label
