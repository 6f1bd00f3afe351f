SELECT
    change_id, fact_id, p.customer_id, full_date, day_of_week, week, month, year, country, city,
    customer_status, customer_txn_count, product_code, product_name, category, product_price,
    discount_used, education, employment_status, gender, age_group, quantity, revenue,
    spend_per_txn, views_before_purchase, discount_amount, visits, txns_by_membership,
    customers_by_demo, return_rate
FROM inserted_purchases p
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_discount USING (discount_id)
LEFT JOIN dim_socio USING (socio_id)
LEFT JOIN dim_demo USING (demo_id)
