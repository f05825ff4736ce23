WITH $layers
SELECT order_month,
       CASE WHEN order_month IS NULL THEN 'no_date' WHEN order_month < '2020-01' THEN 'before_calendar'
            ELSE 'after_calendar' END AS reason,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM fact_order_items ANTI JOIN dim_date ON date = order_date
GROUP BY order_month
