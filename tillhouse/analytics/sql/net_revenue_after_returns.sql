WITH $layers,
refunds AS (SELECT order_item_id, coalesce(sum(refund), 0) AS paid_back FROM silver_returns GROUP BY ALL)
SELECT order_month, category_id, count(*) AS line_count, count(paid_back) AS returned_lines,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS gross_revenue,
       coalesce(sum(paid_back), 0)::DECIMAL(20, 2) AS refunded,
       (gross_revenue - refunded)::DECIMAL(20, 2) AS net_revenue, returned_lines / line_count AS return_rate
FROM sales LEFT JOIN refunds USING (order_item_id)
GROUP BY order_month, category_id
