WITH merged_customers AS (
    SELECT * FROM dim_customer ANTI JOIN customer_changes USING (customer_id)
    UNION ALL
    SELECT DISTINCT customer_id, customer_status, customer_txn_count
    FROM customer_changes
    WHERE op <> 'D'
        AND change_id IN (SELECT max(change_id) FROM customer_changes GROUP BY customer_id)
)
SELECT
    fact_id, f.customer_id, full_date, day_of_week, week, month, year, country, city,
    customer_status, customer_txn_count, product_code, product_name, category, product_price,
    discount_used, education, employment_status, gender, age_group, quantity, revenue,
    spend_per_txn, views_before_purchase, discount_amount, visits, txns_by_membership,
    customers_by_demo, return_rate
FROM merged_facts f
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN merged_customers USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_discount USING (discount_id)
LEFT JOIN dim_socio USING (socio_id)
LEFT JOIN dim_demo USING (demo_id)
