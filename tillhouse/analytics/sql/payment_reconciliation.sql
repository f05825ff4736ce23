WITH $layers,
lines AS (SELECT order_id, sum(total_price) AS total FROM silver_order_items GROUP BY ALL),
payments AS (
    SELECT order_id, sum(amount) AS total, count(amount) > count(DISTINCT amount) AS twice
    FROM silver_payments GROUP BY order_id
)
SELECT o.order_id, coalesce(l.total, 0)::DECIMAL(20, 2) AS due, coalesce(p.total, 0)::DECIMAL(20, 2) AS paid,
       (paid - due)::DECIMAL(20, 2) AS difference,
       CASE WHEN l.order_id IS NULL THEN 'no_lines' WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN paid < due THEN 'underpaid' WHEN twice THEN 'double_charged' ELSE 'overpaid' END AS finding
FROM silver_orders o LEFT JOIN lines l ON l.order_id = o.order_id LEFT JOIN payments p ON p.order_id = o.order_id
WHERE due <> paid
