WITH items AS (
    SELECT DISTINCT customer_id, day, product_id
    FROM dated_purchases
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM items)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(DISTINCT customer_id) AS customers,
    count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT (customer_id, day)) FROM items)
        / (a.holding * b.holding) AS lift
FROM counted a
JOIN counted b USING (customer_id, day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING customers >= 3
