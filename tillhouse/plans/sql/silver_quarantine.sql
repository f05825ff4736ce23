WITH $layers,
judged(table_name, key_value, ingestion_timestamp, reasons) AS (
    SELECT 'products', product_id, ingestion_timestamp, if(price > 0, NULL, 'bad_price') FROM latest_products
    UNION ALL
    SELECT 'orders', order_id, ingestion_timestamp,
           if(customer_id IN (SELECT customer_id FROM silver_customers), NULL, 'no_customer')
    FROM latest_orders
    UNION ALL
    SELECT 'order_items', order_item_id, ingestion_timestamp,
           concat_ws(',', if(price > 0, NULL, 'bad_price'), if(qty > 0, NULL, 'bad_qty'),
                     if(order_id IN (SELECT order_id FROM silver_orders), NULL, 'no_order'),
                     if(product_id IN (SELECT product_id FROM silver_products), NULL, 'no_product'))
    FROM latest_order_items
    UNION ALL
    SELECT 'payments', payment_id, ingestion_timestamp,
           concat_ws(',', if(amount > 0, NULL, 'bad_amount'),
                     if(order_id IN (SELECT order_id FROM silver_orders), NULL, 'no_order'))
    FROM latest_payments
    UNION ALL
    SELECT 'shipments', shipment_id, ingestion_timestamp,
           concat_ws(',', if(lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late'), NULL, 'bad_status'),
                     if(order_id IN (SELECT order_id FROM silver_orders), NULL, 'no_order'))
    FROM latest_shipments
    UNION ALL
    SELECT 'returns', return_id, ingestion_timestamp,
           concat_ws(',', if(refund > 0, NULL, 'bad_refund'),
                     if(order_item_id IN (SELECT order_item_id FROM silver_order_items), NULL, 'no_order_item'))
    FROM latest_returns
)
SELECT * FROM judged WHERE reasons <> ''
