stages(table_name, step, stage, row_count) AS (
    SELECT table_name, 1, 'input', row_count FROM table_totals WHERE layer = 'bronze'
    UNION ALL SELECT 'customers', 2, 'latest', count(*) FROM latest_customers
    UNION ALL SELECT 'customers', 3, 'rules', count(*) FROM silver_customers
    UNION ALL SELECT 'products', 2, 'latest', count(*) FROM latest_products
    UNION ALL SELECT 'products', 3, 'rules', count(*) FROM silver_products
    UNION ALL SELECT 'orders', 2, 'latest', count(*) FROM latest_orders
    UNION ALL SELECT 'orders', 3, 'rules', count(*) FROM latest_orders
    UNION ALL SELECT 'orders', 4, 'fk_customer_id', count(*) FROM silver_orders
    UNION ALL SELECT 'order_items', 2, 'latest', count(*) FROM latest_order_items
    UNION ALL SELECT 'order_items', 3, 'rules', count(*) FROM valid_order_items
    UNION ALL SELECT 'order_items', 4, 'fk_order_id', count(*)
              FROM valid_order_items SEMI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'order_items', 5, 'fk_product_id', count(*) FROM silver_order_items
    UNION ALL SELECT 'payments', 2, 'latest', count(*) FROM latest_payments
    UNION ALL SELECT 'payments', 3, 'rules', count(*) FROM valid_payments
    UNION ALL SELECT 'payments', 4, 'fk_order_id', count(*) FROM silver_payments
    UNION ALL SELECT 'shipments', 2, 'latest', count(*) FROM latest_shipments
    UNION ALL SELECT 'shipments', 3, 'rules', count(*) FROM valid_shipments
    UNION ALL SELECT 'shipments', 4, 'fk_order_id', count(*) FROM silver_shipments
    UNION ALL SELECT 'returns', 2, 'latest', count(*) FROM latest_returns
    UNION ALL SELECT 'returns', 3, 'rules', count(*) FROM valid_returns
    UNION ALL SELECT 'returns', 4, 'fk_order_item_id', count(*) FROM silver_returns
)
