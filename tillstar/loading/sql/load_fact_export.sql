WITH lines AS (
    SELECT line_id, regexp_replace(raw_line, '\r\z', '') AS line, string_split(line, ',') AS f
    FROM fact_export
),
fields AS (SELECT line_id, unnest(f) AS field, generate_subscripts(f, 1) AS i FROM lines),
invalid AS (
    SELECT line_id
    FROM fields
    WHERE field <> '\N' AND NOT CASE
        WHEN i IN (10, 11, 13) THEN regexp_full_match(field, '-?0*[0-9]{1,10}(\.[0-9]{1,2})?')
        WHEN i = 17 THEN regexp_full_match(field, '-?0*[0-9](\.[0-9]{1,4})?')
        ELSE regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
    END
),
judged AS (
    SELECT
        line_id,
        f,
        CASE
            WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN f[1] = 'fact_id' THEN 'header'
            WHEN len(f) <> 17 THEN 'field_count'
            WHEN line_id IN (FROM invalid) THEN 'bad_value'
            WHEN f[1] = '\N' THEN 'no_id'
            ELSE 'loaded'
        END AS status
    FROM lines
)
SELECT
    line_id,
    status,
    try_cast(v[1] AS BIGINT) AS fact_id,
    try_cast(v[2] AS BIGINT) AS date_id,
    try_cast(v[3] AS BIGINT) AS location_id,
    try_cast(v[4] AS BIGINT) AS customer_id,
    try_cast(v[5] AS BIGINT) AS product_id,
    try_cast(v[6] AS BIGINT) AS discount_id,
    try_cast(v[7] AS BIGINT) AS socio_id,
    try_cast(v[8] AS BIGINT) AS demo_id,
    try_cast(v[9] AS BIGINT) AS quantity,
    try_cast(v[10] AS DECIMAL(12, 2)) AS revenue,
    try_cast(v[11] AS DECIMAL(12, 2)) AS spend_per_txn,
    try_cast(v[12] AS BIGINT) AS views_before_purchase,
    try_cast(v[13] AS DECIMAL(12, 2)) AS discount_amount,
    try_cast(v[14] AS BIGINT) AS visits,
    try_cast(v[15] AS BIGINT) AS txns_by_membership,
    try_cast(v[16] AS BIGINT) AS customers_by_demo,
    try_cast(v[17] AS DECIMAL(5, 4)) AS return_rate
FROM (SELECT line_id, status, CASE WHEN status = 'loaded' THEN f END AS v FROM judged)
