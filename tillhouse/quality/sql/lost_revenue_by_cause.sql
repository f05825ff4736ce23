WITH $layers,
causes AS (
    SELECT i.order_id, v.total_price,
           CASE WHEN v.order_item_id IS NULL THEN 'bad_line'
                WHEN NOT EXISTS (FROM raw_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
                WHEN NOT EXISTS (FROM silver_orders o WHERE o.order_id = i.order_id) THEN 'unknown_customer'
                WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
                WHEN NOT EXISTS (FROM silver_products p WHERE p.product_id = i.product_id) THEN 'bad_product'
                ELSE 'kept' END AS cause
    FROM latest_order_items i LEFT JOIN valid_order_items v ON v.order_item_id = i.order_item_id
)
SELECT cause, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       if(cause = 'bad_line', NULL, coalesce(sum(total_price), 0))::DECIMAL(20, 2) AS revenue
FROM causes GROUP BY cause
