WITH $layers,
totals AS (
    SELECT product_id, count(order_item_id) AS lines, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM dim_products LEFT JOIN fact_order_items USING (product_id) GROUP BY ALL
)
SELECT product_id, revenue, row_number() OVER w AS position, (sum(revenue) OVER w)::DECIMAL(20, 2) AS cumulative_revenue,
       CASE WHEN lines = 0 THEN 'unsold' WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM totals WINDOW w AS (ORDER BY revenue DESC, product_id)
