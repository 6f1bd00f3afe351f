WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM dated_purchases
    WHERE customer_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, day)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_percent,
    sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM placed
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
