WITH $layers,
first_loads(table_name, key_value, first_day) AS (
    SELECT 'customers', customer_id, min(ingestion_timestamp)::DATE FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'products', product_id, min(ingestion_timestamp)::DATE FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'orders', order_id, min(ingestion_timestamp)::DATE FROM raw_orders GROUP BY ALL
    UNION ALL SELECT 'order_items', order_item_id, min(ingestion_timestamp)::DATE FROM raw_order_items GROUP BY ALL
    UNION ALL SELECT 'payments', payment_id, min(ingestion_timestamp)::DATE FROM raw_payments GROUP BY ALL
    UNION ALL SELECT 'shipments', shipment_id, min(ingestion_timestamp)::DATE FROM raw_shipments GROUP BY ALL
    UNION ALL SELECT 'returns', return_id, min(ingestion_timestamp)::DATE FROM raw_returns GROUP BY ALL
),
links(child_table, fk_column, parent_table) AS (
    VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'),
           ('order_items', 'product_id', 'products'), ('payments', 'order_id', 'orders'),
           ('shipments', 'order_id', 'orders'), ('returns', 'order_item_id', 'order_items')
),
child_rows(child_table, fk_column, child_key, parent_key) AS (
    SELECT 'orders', 'customer_id', order_id, customer_id FROM latest_orders
    UNION ALL SELECT 'order_items', 'order_id', order_item_id, order_id FROM latest_order_items
    UNION ALL SELECT 'order_items', 'product_id', order_item_id, product_id FROM latest_order_items
    UNION ALL SELECT 'payments', 'order_id', payment_id, order_id FROM latest_payments
    UNION ALL SELECT 'shipments', 'order_id', shipment_id, order_id FROM latest_shipments
    UNION ALL SELECT 'returns', 'order_item_id', return_id, order_item_id FROM latest_returns
),
waits AS (
    SELECT child_table, fk_column, child_key, p.first_day - c.first_day AS days
    FROM child_rows JOIN links USING (child_table, fk_column)
    JOIN first_loads c ON c.table_name = child_table AND c.key_value = child_key
    LEFT JOIN first_loads p ON p.table_name = parent_table AND p.key_value = parent_key
    WHERE parent_key IS NOT NULL
),
sorted AS (
    SELECT child_table, fk_column, count(child_key) AS children, count(child_key) - count(days) AS never_arrived,
           count(*) FILTER (days > 0) AS waited, list(days::INT ORDER BY days) FILTER (days > 0) AS rising
    FROM links LEFT JOIN waits USING (child_table, fk_column) GROUP BY ALL
)
SELECT * EXCLUDE (rising), rising[(waited + 1) // 2] AS median_days, rising[(95 * waited + 99) // 100] AS p95_days,
       rising[waited] AS max_days
FROM sorted
