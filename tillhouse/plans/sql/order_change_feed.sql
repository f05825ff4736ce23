WITH $layers,
earlier AS (WITH $layers_before(2023-01-01) FROM silver_orders)
SELECT order_id, 'update' AS change, n.customer_id, n.store_id, n.order_date, n.promotion_id,
       concat_ws(',', if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
                 if(o.store_id IS DISTINCT FROM n.store_id, 'store_id', NULL),
                 if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
                 if(o.promotion_id IS DISTINCT FROM n.promotion_id, 'promotion_id', NULL)) AS changed_columns
FROM earlier o JOIN silver_orders n USING (order_id) WHERE changed_columns <> ''
UNION ALL
SELECT order_id, 'insert', customer_id, store_id, order_date, promotion_id, NULL
FROM silver_orders ANTI JOIN earlier USING (order_id)
UNION ALL
SELECT order_id, 'delete', customer_id, store_id, order_date, promotion_id, NULL
FROM earlier ANTI JOIN silver_orders USING (order_id)
