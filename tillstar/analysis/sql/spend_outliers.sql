WITH centred AS (
    SELECT
        fact_id, category, spend_per_txn,
        quantile_disc(spend_per_txn, 0.5) OVER (PARTITION BY category) AS category_median
    FROM fact_sales
    LEFT JOIN dim_product USING (product_id)
    WHERE spend_per_txn IS NOT NULL
)
SELECT
    *,
    quantile_disc(abs(spend_per_txn - category_median), 0.5)
        OVER (PARTITION BY category)::DECIMAL(12, 2) AS category_mad
FROM centred
QUALIFY category_mad > 0 AND abs(spend_per_txn - category_median) > 8 * category_mad
