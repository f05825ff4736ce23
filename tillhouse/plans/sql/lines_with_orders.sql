WITH $layers
SELECT i.*, customer_id, order_date FROM raw_order_items i JOIN silver_orders USING (order_id)
