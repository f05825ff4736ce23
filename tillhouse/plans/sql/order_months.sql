WITH $layers
SELECT order_id, o.order_date AS date_text, reading AS order_date, strftime(reading, '%Y-%m') AS order_month
FROM raw_orders o LEFT JOIN date_readings r ON r.date_text = o.order_date
