WITH filled AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME SELECT 'orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_order_items
    UNION ALL BY NAME SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_payments
    UNION ALL BY NAME SELECT 'shipments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_shipments
    UNION ALL BY NAME SELECT 'returns' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_returns
)
SELECT table_name, column_name, row_count, row_count - present AS null_count, row_count = present AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count, ingestion_timestamp))
      INTO NAME column_name VALUE present)
