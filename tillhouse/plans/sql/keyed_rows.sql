keyed_rows(table_name, key_value, money, loaded_at, content) AS (
    SELECT 'customers', customer_id, NULL, ingestion_timestamp,
        to_json((city, signup_date)) FROM silver_customers
    UNION ALL SELECT 'products', product_id, price, ingestion_timestamp,
        to_json((category_id, supplier_id, price)) FROM silver_products
    UNION ALL SELECT 'orders', order_id, NULL, ingestion_timestamp,
        to_json((customer_id, store_id, order_date, promotion_id)) FROM silver_orders
    UNION ALL SELECT 'order_items', order_item_id, total_price, ingestion_timestamp,
        to_json((order_id, product_id, qty, price, total_price)) FROM silver_order_items
    UNION ALL SELECT 'payments', payment_id, amount, ingestion_timestamp,
        to_json((order_id, amount)) FROM silver_payments
    UNION ALL SELECT 'shipments', shipment_id, NULL, ingestion_timestamp,
        to_json((order_id, status)) FROM silver_shipments
    UNION ALL SELECT 'returns', return_id, refund, ingestion_timestamp,
        to_json((order_item_id, refund)) FROM silver_returns
    UNION ALL SELECT 'fact_order_items', order_item_id, total_price, NULL,
        to_json(t) FROM fact_order_items t
    UNION ALL SELECT 'dim_products', product_id, price, NULL,
        to_json(t) FROM dim_products t
    UNION ALL SELECT 'dim_customers', customer_id, NULL, NULL,
        to_json(t) FROM dim_customers t
)
