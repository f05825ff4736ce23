WITH $layers,
orphans(child_table, fk_column, fk_value, loaded) AS (
    SELECT 'orders', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM raw_customers)
    FROM latest_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM valid_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM valid_order_items ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'payments', 'order_id', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM valid_payments ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'shipments', 'order_id', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM valid_shipments ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'returns', 'order_item_id', order_item_id, order_item_id IN (SELECT order_item_id FROM raw_order_items)
    FROM valid_returns ANTI JOIN silver_order_items USING (order_item_id)
)
SELECT child_table, fk_column, fk_value, count(*) AS orphan_rows,
       CASE WHEN fk_value IS NULL THEN 'null_key' WHEN loaded THEN 'rejected_parent' ELSE 'unknown_parent' END AS cause
FROM orphans GROUP BY ALL
