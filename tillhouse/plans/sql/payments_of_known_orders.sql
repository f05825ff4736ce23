SELECT * FROM raw_payments WHERE order_id IN (SELECT order_id FROM raw_orders)
