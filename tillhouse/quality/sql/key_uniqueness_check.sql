WITH $layers,
subjects(table_name, column_name, cells) AS (
    SELECT 'raw_customers', 'customer_id', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', list(product_id) FROM raw_products
    UNION ALL SELECT 'raw_orders', 'order_id', list(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_item_id', list(order_item_id) FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'payment_id', list(payment_id) FROM raw_payments
    UNION ALL SELECT 'raw_shipments', 'shipment_id', list(shipment_id) FROM raw_shipments
    UNION ALL SELECT 'raw_returns', 'return_id', list(return_id) FROM raw_returns
    UNION ALL SELECT 'raw_payments', 'order_id', list(order_id) FROM raw_payments
    UNION ALL SELECT 'raw_returns', 'order_item_id', list(order_item_id) FROM raw_returns
    UNION ALL SELECT 'silver_products', 'product_id', list(product_id) FROM silver_products
),
counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM subjects) GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_values,
       count(*) FILTER (copies > 1) AS repeated_values, row_count = distinct_values AS passed
FROM subjects LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
