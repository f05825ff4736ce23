WITH $layers,
newest(table_name, key_value, ingestion_timestamp, reasons) AS (
    SELECT 'products', product_id, ingestion_timestamp, if(price > 0, '', 'bad_price') FROM latest_products
    UNION ALL SELECT 'order_items', order_item_id, ingestion_timestamp,
        concat_ws(',', if(price > 0, NULL, 'bad_price'), if(qty > 0, NULL, 'bad_qty')) FROM latest_order_items
    UNION ALL SELECT 'payments', payment_id, ingestion_timestamp, if(amount > 0, '', 'bad_amount') FROM latest_payments
    UNION ALL SELECT 'shipments', shipment_id, ingestion_timestamp,
        if(lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late'), '', 'bad_status') FROM latest_shipments
    UNION ALL SELECT 'returns', return_id, ingestion_timestamp, if(refund > 0, '', 'bad_refund') FROM latest_returns
),
valid(table_name, key_value, valid_at) AS (
    SELECT 'products', product_id, ingestion_timestamp FROM raw_products WHERE price > 0
    UNION ALL SELECT 'order_items', order_item_id, ingestion_timestamp FROM raw_order_items WHERE price > 0 AND qty > 0
    UNION ALL SELECT 'payments', payment_id, ingestion_timestamp FROM raw_payments WHERE amount > 0
    UNION ALL SELECT 'shipments', shipment_id, ingestion_timestamp FROM raw_shipments
        WHERE lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late')
    UNION ALL SELECT 'returns', return_id, ingestion_timestamp FROM raw_returns WHERE refund > 0
)
SELECT table_name, key_value, ingestion_timestamp, max(valid_at) AS last_valid_at, reasons
FROM newest JOIN valid USING (table_name, key_value) WHERE reasons <> '' GROUP BY ALL
