WITH RECURSIVE $layers,
members AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
arcs AS (
    SELECT a.product_id, b.product_id AS partner, count(*) AS weight
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
),
nodes AS (
    SELECT product_id, count(*) AS links, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM arcs GROUP BY product_id
),
scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, partner, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (product_id) JOIN arcs USING (product_id)
    WHERE iteration < 15 GROUP BY iteration, partner, n
)
SELECT product_id, links, strength, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 15
