WITH $layers,
grid AS (
    SELECT category_id, unnest((SELECT list(date) FROM dim_date)) AS date
    FROM (SELECT DISTINCT category_id FROM dim_products)
),
daily AS (
    SELECT g.category_id, date, count(order_item_id) AS line_count,
           coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM grid g LEFT JOIN sales s ON s.category_id IS NOT DISTINCT FROM g.category_id AND order_date = date
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (w RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (w RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(20, 2) AS revenue_28d,
       (date - max(date) FILTER (line_count > 0) OVER w)::INT AS days_since_sale
FROM daily WINDOW w AS (PARTITION BY category_id ORDER BY date)
