WITH $layers
SELECT store_id, strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (status IS NULL) AS unshipped_orders, count(*) FILTER (status = 'shipped') AS shipped,
       count(*) FILTER (status = 'delivered') AS delivered, count(*) FILTER (status = 'late') AS late,
       late / nullif(late + delivered, 0) AS late_rate
FROM silver_orders LEFT JOIN silver_shipments USING (order_id)
GROUP BY store_id, order_month
