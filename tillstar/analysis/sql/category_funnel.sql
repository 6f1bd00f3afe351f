SELECT
    year,
    category,
    count(*) AS purchases,
    sum(visits)::BIGINT AS total_visits,
    sum(views_before_purchase)::BIGINT AS total_views,
    sum(quantity)::BIGINT AS total_quantity,
    sum(revenue)::DECIMAL(22, 2) AS total_revenue,
    sum(discount_amount)::DECIMAL(22, 2) AS total_discount,
    100 * count(*) / nullif(sum(visits), 0) AS conv_rate_percent,
    sum(revenue * (1 - coalesce(return_rate, 0)))::DOUBLE AS net_revenue
FROM fact_with_dim
GROUP BY ALL
