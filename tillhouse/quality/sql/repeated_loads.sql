WITH sightings(table_name, load_date, record) AS (
    SELECT 'customers', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY customer_id, city, signup_date) FROM raw_customers
    UNION SELECT 'products', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY product_id, category_id, supplier_id, price) FROM raw_products
    UNION SELECT 'orders', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY order_id, customer_id, store_id, order_date, promotion_id) FROM raw_orders
    UNION SELECT 'order_items', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY order_item_id, order_id, product_id, qty, price) FROM raw_order_items
    UNION SELECT 'payments', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY payment_id, order_id, amount) FROM raw_payments
    UNION SELECT 'shipments', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY shipment_id, order_id, status) FROM raw_shipments
    UNION SELECT 'returns', ingestion_timestamp::DATE,
        dense_rank() OVER (ORDER BY return_id, order_item_id, refund) FROM raw_returns
),
loads AS (
    SELECT table_name, load_date, count(*) AS distinct_rows,
           lag(load_date) OVER w AS previous_load, lag(count(*)) OVER w AS previous_rows
    FROM sightings GROUP BY table_name, load_date
    WINDOW w AS (PARTITION BY table_name ORDER BY load_date)
),
firsts AS (SELECT table_name, record, min(load_date) AS first_load FROM sightings GROUP BY ALL)
SELECT l.table_name, l.load_date, distinct_rows,
       count(*) FILTER (first_load < l.load_date) AS resent_rows, count(p.record) AS from_previous_load,
       coalesce(count(p.record) * 10 >= previous_rows * 9, false) AS repeats_previous
FROM loads l
JOIN sightings s USING (table_name, load_date)
JOIN firsts f ON f.table_name = l.table_name AND f.record = s.record
LEFT JOIN sightings p ON p.table_name = l.table_name AND p.record = s.record AND p.load_date = previous_load
GROUP BY l.table_name, l.load_date, distinct_rows, previous_rows
