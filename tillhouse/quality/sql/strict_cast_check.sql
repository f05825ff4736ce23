WITH $layers,
conversions(table_name, column_name, key_value, lost) AS (
    SELECT 'customers', 'signup_date', customer_id, reading IS NULL
    FROM latest_customers JOIN date_readings ON date_text = signup_date
    UNION ALL SELECT 'orders', 'order_date', order_id, reading IS NULL
    FROM latest_orders JOIN date_readings ON date_text = order_date
    UNION ALL SELECT 'products', 'price', product_id, price IS NULL FROM silver_products
    UNION ALL SELECT 'order_items', 'price', order_item_id, price IS NULL FROM valid_order_items
    UNION ALL SELECT 'order_items', 'total_price', order_item_id, total_price IS NULL
    FROM valid_order_items WHERE price IS NOT NULL
    UNION ALL SELECT 'payments', 'amount', payment_id, amount IS NULL FROM valid_payments
    UNION ALL SELECT 'returns', 'refund', return_id, refund IS NULL FROM valid_returns
)
SELECT table_name, column_name, count(key_value) AS checked, count(*) FILTER (lost) AS failed,
       min(key_value) FILTER (lost) AS first_bad_key, failed = 0 AS passed
FROM (VALUES ('customers', 'signup_date'), ('orders', 'order_date'), ('products', 'price'), ('order_items', 'price'),
             ('order_items', 'total_price'), ('payments', 'amount'), ('returns', 'refund'))
     AS checks(table_name, column_name)
LEFT JOIN conversions USING (table_name, column_name)
GROUP BY table_name, column_name
