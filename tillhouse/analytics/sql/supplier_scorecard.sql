WITH $layers,
refunds AS (SELECT order_item_id, sum(refund) AS paid_back FROM silver_returns GROUP BY ALL)
SELECT supplier_id, count(DISTINCT p.product_id) AS product_count, count(DISTINCT f.product_id) AS sold_products,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(paid_back), 0)::DECIMAL(20, 2) AS refunded,
       count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM silver_shipments WHERE status = 'late'))
           AS late_orders,
       refunded::DOUBLE / nullif(revenue, 0) AS refund_share
FROM dim_products p LEFT JOIN fact_order_items f ON f.product_id = p.product_id LEFT JOIN refunds USING (order_item_id)
GROUP BY supplier_id
