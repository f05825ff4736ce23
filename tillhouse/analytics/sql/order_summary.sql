WITH $layers,
refunds AS (SELECT order_id, refund FROM silver_returns JOIN silver_order_items USING (order_item_id))
SELECT order_id, customer_id, order_date,
       (SELECT count(*) FROM silver_order_items WHERE order_id = o.order_id) AS line_count,
       (SELECT coalesce(sum(qty), 0) FROM silver_order_items WHERE order_id = o.order_id)::BIGINT AS units,
       (SELECT coalesce(sum(total_price), 0) FROM silver_order_items WHERE order_id = o.order_id)::DECIMAL(20, 2)
           AS revenue,
       (SELECT count(*) FROM silver_payments WHERE order_id = o.order_id) AS payment_count,
       (SELECT coalesce(sum(amount), 0) FROM silver_payments WHERE order_id = o.order_id)::DECIMAL(20, 2) AS paid,
       (SELECT count(*) FROM refunds WHERE order_id = o.order_id) AS return_count,
       (SELECT coalesce(sum(refund), 0) FROM refunds WHERE order_id = o.order_id)::DECIMAL(20, 2) AS refunded,
       (SELECT count(*) FROM silver_shipments WHERE order_id = o.order_id) AS shipment_count,
       (SELECT CASE WHEN count(*) = 0 THEN 'none' WHEN bool_or(status = 'late') THEN 'late'
                    WHEN bool_or(status = 'shipped') THEN 'shipped' ELSE 'delivered' END
        FROM silver_shipments WHERE order_id = o.order_id) AS delivery
FROM silver_orders o
