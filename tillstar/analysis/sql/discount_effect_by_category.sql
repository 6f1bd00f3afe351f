WITH sides AS (
    SELECT
        category,
        customer_status,
        CASE WHEN discount_used = 'Yes' THEN spend_per_txn END AS with_discount,
        CASE WHEN discount_used = 'No' THEN spend_per_txn END AS without_discount
    FROM fact_with_dim
    WHERE spend_per_txn IS NOT NULL AND discount_used IN ('Yes', 'No')
)
SELECT
    category,
    customer_status,
    count(with_discount) AS n_yes,
    count(without_discount) AS n_no,
    avg(with_discount) AS mean_yes,
    avg(without_discount) AS mean_no,
    (mean_yes - mean_no)
        / nullif(sqrt(var_samp(with_discount) / n_yes + var_samp(without_discount) / n_no), 0)
        AS t_statistic
FROM sides
GROUP BY category, customer_status
