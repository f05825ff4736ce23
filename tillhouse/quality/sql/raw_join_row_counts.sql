WITH links(child_table, fk_column, matches) AS (
    SELECT 'orders', 'customer_id',
           list((SELECT count(*) FROM raw_customers p WHERE p.customer_id = c.customer_id)) FROM raw_orders c
    UNION ALL SELECT 'order_items', 'order_id',
           list((SELECT count(*) FROM raw_orders p WHERE p.order_id = c.order_id)) FROM raw_order_items c
    UNION ALL SELECT 'order_items', 'product_id',
           list((SELECT count(*) FROM raw_products p WHERE p.product_id = c.product_id)) FROM raw_order_items c
    UNION ALL SELECT 'payments', 'order_id',
           list((SELECT count(*) FROM raw_orders p WHERE p.order_id = c.order_id)) FROM raw_payments c
    UNION ALL SELECT 'shipments', 'order_id',
           list((SELECT count(*) FROM raw_orders p WHERE p.order_id = c.order_id)) FROM raw_shipments c
    UNION ALL SELECT 'returns', 'order_item_id',
           list((SELECT count(*) FROM raw_order_items p WHERE p.order_item_id = c.order_item_id)) FROM raw_returns c
)
SELECT child_table, fk_column, coalesce(len(matches), 0) AS expected_rows,
       coalesce(list_sum(matches), 0)::BIGINT AS actual_rows,
       coalesce(len([n FOR n IN matches IF n = 0]), 0) AS lost_rows,
       coalesce(list_sum([n - 1 FOR n IN matches IF n > 0]), 0)::BIGINT AS extra_rows,
       expected_rows = actual_rows AS passed
FROM links
