WITH waits AS (
    SELECT
        lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day,
        coalesce(next_day, max(day) OVER ()) - day AS wait_days
    FROM (SELECT DISTINCT customer_id, day FROM dated_purchases WHERE customer_id IS NOT NULL)
),
lengths AS (
    SELECT
        wait_days::INT AS wait_days,
        sum(count(*)) OVER (ORDER BY wait_days DESC)::BIGINT AS at_risk,
        count(next_day) AS returned,
        count(*) - count(next_day) AS censored
    FROM waits
    GROUP BY wait_days
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY wait_days) AS still_away
FROM lengths
