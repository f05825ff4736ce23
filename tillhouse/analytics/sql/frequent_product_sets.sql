WITH $layers,
members AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
needed AS (SELECT greatest(10, count(DISTINCT order_id) / 10000) FROM members),
twos AS (
    SELECT order_id, [s.product_id, m.product_id] AS items
    FROM members s JOIN members m USING (order_id) WHERE m.product_id > s.product_id
    QUALIFY count(*) OVER (PARTITION BY items) >= (FROM needed)
),
threes AS (
    SELECT order_id, list_append(s.items, product_id) AS items
    FROM twos s JOIN members USING (order_id) WHERE product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM needed)
),
fours AS (
    SELECT order_id, list_append(s.items, product_id) AS items
    FROM threes s JOIN members USING (order_id) WHERE product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM needed)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY items
