WITH old AS (WITH $layers, $keyed_rows FROM keyed_rows),
new AS (
    WITH bronze_customers AS (FROM raw_customers WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    bronze_products AS (FROM raw_products WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    bronze_orders AS (FROM raw_orders WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    bronze_order_items AS (FROM raw_order_items WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    bronze_payments AS (FROM raw_payments WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    bronze_shipments AS (FROM raw_shipments WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    bronze_returns AS (FROM raw_returns WHERE ingestion_timestamp::DATE NOT BETWEEN '2023-11-20' AND '2023-11-26'),
    $cleaning, $keyed_rows
    FROM keyed_rows
)
SELECT table_name, key_value,
       CASE WHEN new.content IS NULL THEN 'removed' WHEN old.content IS NULL THEN 'restored' ELSE 'reverted' END AS change,
       old.money AS money_before, new.money AS money_after
FROM old FULL JOIN new USING (table_name, key_value)
WHERE old.content IS DISTINCT FROM new.content OR old.loaded_at <> new.loaded_at
