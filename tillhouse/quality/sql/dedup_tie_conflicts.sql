WITH loaded(table_name, key_value, ingestion_timestamp, names, cells) AS (
    SELECT 'customers', customer_id, ingestion_timestamp, ['city', 'signup_date'], [city, signup_date]
    FROM raw_customers
    UNION ALL SELECT 'products', product_id, ingestion_timestamp, ['category_id', 'supplier_id', 'price'],
        [category_id::VARCHAR, supplier_id::VARCHAR, (price + 0.0)::VARCHAR] FROM raw_products
    UNION ALL SELECT 'orders', order_id, ingestion_timestamp, ['customer_id', 'store_id', 'order_date', 'promotion_id'],
        [customer_id::VARCHAR, store_id::VARCHAR, order_date, promotion_id::VARCHAR] FROM raw_orders
    UNION ALL SELECT 'order_items', order_item_id, ingestion_timestamp, ['order_id', 'product_id', 'qty', 'price'],
        [order_id::VARCHAR, product_id::VARCHAR, qty::VARCHAR, (price + 0.0)::VARCHAR] FROM raw_order_items
    UNION ALL SELECT 'payments', payment_id, ingestion_timestamp, ['order_id', 'amount'],
        [order_id::VARCHAR, (amount + 0.0)::VARCHAR] FROM raw_payments
    UNION ALL SELECT 'shipments', shipment_id, ingestion_timestamp, ['order_id', 'status'],
        [order_id::VARCHAR, status] FROM raw_shipments
    UNION ALL SELECT 'returns', return_id, ingestion_timestamp, ['order_item_id', 'refund'],
        [order_item_id::VARCHAR, (refund + 0.0)::VARCHAR] FROM raw_returns
),
tied AS (
    SELECT table_name, key_value, ingestion_timestamp, names, count(*) AS tied_rows, list(DISTINCT cells) AS variants
    FROM (FROM loaded QUALIFY rank() OVER (PARTITION BY table_name, key_value ORDER BY ingestion_timestamp DESC) = 1)
    GROUP BY ALL
)
SELECT table_name, key_value, ingestion_timestamp, tied_rows, len(variants) AS versions,
       array_to_string([names[i] FOR i IN generate_series(1, len(names))
                        IF len([v FOR v IN variants IF v[i] IS DISTINCT FROM variants[1][i]]) > 0], ',')
           AS differing_columns
FROM tied WHERE len(variants) > 1
