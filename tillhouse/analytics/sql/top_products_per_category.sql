WITH $layers,
totals AS (
    SELECT order_month, category_id, product_id, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue,
           sum(qty)::BIGINT AS units
    FROM sales WHERE order_month IS NOT NULL GROUP BY ALL
)
SELECT order_month, category_id, (row_number() OVER (w ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, revenue, units, revenue::DOUBLE / nullif(sum(revenue) OVER w, 0) AS revenue_share
FROM totals WINDOW w AS (PARTITION BY order_month, category_id) QUALIFY position <= 5
