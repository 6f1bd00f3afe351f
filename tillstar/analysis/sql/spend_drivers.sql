WITH kept AS (
    SELECT spend_per_txn AS spend, to_json(v) AS row FROM fact_with_dim v WHERE spend IS NOT NULL
),
names AS (
    SELECT [
        'year', 'month', 'day_of_week', 'country', 'customer_status', 'category', 'discount_used',
        'education', 'employment_status', 'gender', 'age_group'
    ] AS attributes
),
means AS (
    SELECT attribute, count(*) AS n, avg(spend) AS mean
    FROM (SELECT *, unnest((FROM names)) AS attribute FROM kept)
    GROUP BY attribute, row ->> attribute
)
SELECT
    attribute,
    count(mean) AS group_count,
    min(mean) AS lowest_mean,
    max(mean) AS highest_mean,
    sum(n * pow(mean - (SELECT avg(spend) FROM kept), 2))
        / (SELECT nullif(count(*) * var_pop(spend), 0) FROM kept) AS explained_share
FROM (SELECT unnest(attributes) AS attribute FROM names)
LEFT JOIN means USING (attribute)
GROUP BY attribute
