WITH $layers,
running AS (
    SELECT order_item_id, return_id, refund, sum(refund) OVER w AS so_far, row_number() OVER w AS nth
    FROM silver_returns WINDOW w AS (PARTITION BY order_item_id ORDER BY ingestion_timestamp, return_id)
)
SELECT order_item_id, order_id, total_price, count(*) AS return_count, sum(refund)::DECIMAL(20, 2) AS refunded,
       (sum(refund) - total_price)::DECIMAL(20, 2) AS excess,
       arg_min(return_id, nth) FILTER (so_far > total_price) AS crossing_return_id
FROM silver_order_items JOIN running USING (order_item_id)
GROUP BY order_item_id, order_id, total_price HAVING sum(refund) > total_price
