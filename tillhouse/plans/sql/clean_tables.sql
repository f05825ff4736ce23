latest_customers AS (
    FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY ingestion_timestamp DESC, city DESC NULLS LAST, signup_date DESC NULLS LAST) = 1
),
latest_products AS (
    FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY ingestion_timestamp DESC, category_id DESC NULLS LAST, supplier_id DESC NULLS LAST,
                 price DESC NULLS LAST) = 1
),
latest_orders AS (
    FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY ingestion_timestamp DESC, customer_id DESC NULLS LAST, store_id DESC NULLS LAST,
                 order_date DESC NULLS LAST, promotion_id DESC NULLS LAST) = 1
),
latest_order_items AS (
    FROM bronze_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id
        ORDER BY ingestion_timestamp DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 qty DESC NULLS LAST, price DESC NULLS LAST) = 1
),
latest_payments AS (
    FROM bronze_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id
        ORDER BY ingestion_timestamp DESC, order_id DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
latest_shipments AS (
    FROM bronze_shipments
    QUALIFY row_number() OVER (PARTITION BY shipment_id
        ORDER BY ingestion_timestamp DESC, order_id DESC NULLS LAST, status DESC NULLS LAST) = 1
),
latest_returns AS (
    FROM bronze_returns
    QUALIFY row_number() OVER (PARTITION BY return_id
        ORDER BY ingestion_timestamp DESC, order_item_id DESC NULLS LAST, refund DESC NULLS LAST) = 1
),
date_readings AS (
    SELECT date_text,
           TRY(make_date(part.y::INT, coalesce(nullif(part.m, ''), '1')::INT, coalesce(nullif(part.d, ''), '1')::INT))
               AS reading
    FROM (
        SELECT date_text,
               regexp_extract(date_text, '(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:space:]]*\z',
                              ['y', 'm', 'd']) AS part
        FROM (SELECT signup_date AS date_text FROM bronze_customers UNION SELECT order_date FROM bronze_orders)
    )
),
-- Money goes through text, because it is the shortest decimal form of a double that is rounded.
silver_products AS (
    SELECT * REPLACE (TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price) FROM latest_products WHERE price > 0
),
valid_order_items AS (
    SELECT *, TRY_CAST(qty::DECIMAL(20, 0) * price AS DECIMAL(10, 2)) AS total_price
    FROM (
        SELECT * REPLACE (TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price)
        FROM latest_order_items WHERE price > 0 AND qty > 0
    )
),
valid_payments AS (
    SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(10, 2)) AS amount) FROM latest_payments WHERE amount > 0
),
valid_shipments AS (
    FROM (SELECT * REPLACE (lower(trim(status, ' ')) AS status) FROM latest_shipments)
    WHERE status IN ('shipped', 'delivered', 'late')
),
valid_returns AS (
    SELECT * REPLACE (TRY_CAST(refund::VARCHAR AS DECIMAL(10, 2)) AS refund) FROM latest_returns WHERE refund > 0
),
silver_customers AS (
    SELECT customer_id, city, reading AS signup_date, ingestion_timestamp
    FROM latest_customers LEFT JOIN date_readings ON date_text = signup_date
),
silver_orders AS (
    SELECT order_id, customer_id, store_id, reading AS order_date, promotion_id, ingestion_timestamp
    FROM latest_orders LEFT JOIN date_readings ON date_text = order_date
    WHERE customer_id IN (SELECT customer_id FROM silver_customers)
),
silver_order_items AS (
    FROM valid_order_items
    WHERE order_id IN (SELECT order_id FROM silver_orders) AND product_id IN (SELECT product_id FROM silver_products)
),
silver_payments AS (FROM valid_payments WHERE order_id IN (SELECT order_id FROM silver_orders)),
silver_shipments AS (FROM valid_shipments WHERE order_id IN (SELECT order_id FROM silver_orders)),
silver_returns AS (FROM valid_returns WHERE order_item_id IN (SELECT order_item_id FROM silver_order_items)),
fact_order_items AS (
    SELECT order_item_id, order_id, product_id, customer_id, order_date, strftime(order_date, '%Y-%m') AS order_month,
           qty, price, total_price
    FROM silver_order_items JOIN silver_orders USING (order_id)
),
dim_products AS (SELECT product_id, category_id, supplier_id, price FROM silver_products),
dim_customers AS (
    SELECT customer_id, city, signup_date, strftime(signup_date, '%Y-%m') AS signup_month FROM silver_customers
),
dim_date AS (
    SELECT d::DATE AS date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, monthname(d) AS month_name,
           dayname(d) AS day_name, quarter(d)::INT AS quarter, strftime(d, '%Y-%m') AS year_month
    FROM generate_series(DATE '2020-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS days(d)
),
sales AS (SELECT f.*, category_id, supplier_id FROM fact_order_items f JOIN dim_products USING (product_id)),
table_totals(layer, table_name, row_count, money_total) AS (
    SELECT 'bronze', 'customers', count(*), NULL FROM bronze_customers
    UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM bronze_products
    UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM bronze_orders
    UNION ALL SELECT 'bronze', 'order_items', count(*), NULL FROM bronze_order_items
    UNION ALL SELECT 'bronze', 'payments', count(*), NULL FROM bronze_payments
    UNION ALL SELECT 'bronze', 'shipments', count(*), NULL FROM bronze_shipments
    UNION ALL SELECT 'bronze', 'returns', count(*), NULL FROM bronze_returns
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'products', count(*), coalesce(sum(price), 0) FROM silver_products
    UNION ALL SELECT 'silver', 'orders', count(*), NULL FROM silver_orders
    UNION ALL SELECT 'silver', 'order_items', count(*), coalesce(sum(total_price), 0) FROM silver_order_items
    UNION ALL SELECT 'silver', 'payments', count(*), coalesce(sum(amount), 0) FROM silver_payments
    UNION ALL SELECT 'silver', 'shipments', count(*), NULL FROM silver_shipments
    UNION ALL SELECT 'silver', 'returns', count(*), coalesce(sum(refund), 0) FROM silver_returns
    UNION ALL SELECT 'gold', 'fact_order_items', count(*), coalesce(sum(total_price), 0) FROM fact_order_items
    UNION ALL SELECT 'gold', 'dim_products', count(*), coalesce(sum(price), 0) FROM dim_products
    UNION ALL SELECT 'gold', 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM dim_date
)
