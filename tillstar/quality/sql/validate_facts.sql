WITH judged AS (
    SELECT
        fact_id,
        flatten([
            if(date_id NOTNULL AND date_id NOT IN (SELECT date_id FROM dim_date),
                ['orphan_date'], []),
            if(location_id NOTNULL AND location_id NOT IN (SELECT location_id FROM dim_location),
                ['orphan_location'], []),
            if(customer_id NOTNULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer),
                ['orphan_customer'], []),
            if(product_id NOTNULL AND product_id NOT IN (SELECT product_id FROM dim_product),
                ['orphan_product'], []),
            if(discount_id NOTNULL AND discount_id NOT IN (SELECT discount_id FROM dim_discount),
                ['orphan_discount'], []),
            if(socio_id NOTNULL AND socio_id NOT IN (SELECT socio_id FROM dim_socio),
                ['orphan_socio'], []),
            if(demo_id NOTNULL AND demo_id NOT IN (SELECT demo_id FROM dim_demo),
                ['orphan_demo'], []),
            if(visits < 0, ['negative_visits'], []),
            if(quantity = 0, ['zero_quantity'], []),
            if(return_rate < 0 OR return_rate > 1, ['bad_return_rate'], [])
        ]) AS reasons
    FROM fact_sales
)
SELECT * FROM judged WHERE len(reasons) > 0
