WITH repeated AS (
    SELECT dimension, member_id, count(*) AS copies, count(DISTINCT content) AS versions
    FROM dimension_members
    GROUP BY ALL
    HAVING count(*) > 1
),
used AS (SELECT dimension, member_id, count(*) AS n FROM fact_keys GROUP BY ALL)
SELECT repeated.*, coalesce(n, 0) AS fact_rows, fact_rows * (copies - 1) AS extra_rows
FROM repeated
LEFT JOIN used USING (dimension, member_id)
