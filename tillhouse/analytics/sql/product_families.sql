WITH RECURSIVE $layers,
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM fact_order_items)
),
strong AS (
    SELECT a.product_id, b.product_id AS partner
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(*) >= 3 AND 20 * count(*) >= a.baskets + b.baskets - count(*)
),
reach(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM members
    UNION SELECT partner, origin FROM reach JOIN strong USING (product_id) WHERE origin < partner
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT count(*) FROM strong s WHERE s.product_id = f.product_id) AS links
FROM (SELECT product_id, min(origin) AS family_id FROM reach GROUP BY ALL) f
