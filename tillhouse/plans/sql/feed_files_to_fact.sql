WITH $deliveries,
bronze_customers(customer_id, city, signup_date, ingestion_timestamp) AS (
    SELECT cells[1]::BIGINT, cells[2], cells[3], arrived_at
    FROM file_records WHERE feed = 'customers' AND problem IS NULL
),
bronze_products(product_id, category_id, supplier_id, price, ingestion_timestamp) AS (
    SELECT cells[1]::BIGINT, cells[2]::BIGINT, cells[3]::BIGINT, cells[4]::DOUBLE, arrived_at
    FROM file_records WHERE feed = 'products' AND problem IS NULL
),
bronze_orders(order_id, customer_id, store_id, order_date, promotion_id, ingestion_timestamp) AS (
    SELECT cells[1]::BIGINT, cells[2]::BIGINT, cells[3]::BIGINT, cells[4], cells[5]::BIGINT, arrived_at
    FROM file_records WHERE feed = 'orders' AND problem IS NULL
),
bronze_order_items(order_item_id, order_id, product_id, qty, price, ingestion_timestamp) AS (
    SELECT cells[1]::BIGINT, cells[2]::BIGINT, cells[3]::BIGINT, cells[4]::INT, cells[5]::DOUBLE, arrived_at
    FROM file_records WHERE feed = 'order_items' AND problem IS NULL
),
$cleaning
SELECT * FROM fact_order_items
