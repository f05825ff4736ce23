SELECT *, TRY_CAST(qty::DECIMAL(20, 0) * price AS DECIMAL(10, 2)) AS total_price
FROM (SELECT order_item_id, qty, TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price FROM raw_order_items)
