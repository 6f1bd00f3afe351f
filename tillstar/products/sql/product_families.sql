WITH RECURSIVE products AS (
    SELECT product_id, count(DISTINCT customer_id) AS buyers FROM purchase_steps GROUP BY product_id
),
neighbours AS (
    SELECT customer_id, previous_id AS here, product_id AS there FROM purchase_steps
    UNION
    SELECT customer_id, product_id, previous_id FROM purchase_steps
),
links AS (
    SELECT here, there
    FROM neighbours
    JOIN products a ON a.product_id = here
    JOIN products b ON b.product_id = there
    WHERE here <> there
    GROUP BY here, there, a.buyers, b.buyers
    HAVING count(*) >= 2 AND 20 * count(*) >= greatest(a.buyers, b.buyers)
),
reachable AS (
    SELECT product_id, product_id AS relative FROM products
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY product_id
