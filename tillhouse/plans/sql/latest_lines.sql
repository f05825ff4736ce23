WITH $layers
SELECT * FROM latest_order_items
JOIN (SELECT order_item_id, count(*) AS loaded_rows FROM raw_order_items GROUP BY ALL) USING (order_item_id)
