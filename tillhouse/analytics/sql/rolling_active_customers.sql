WITH $layers
SELECT date, count(DISTINCT customer_id) FILTER (date - order_date < 1) AS active_1d,
       count(DISTINCT customer_id) FILTER (date - order_date < 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (date - order_date < 30) AS active_30d,
       count(DISTINCT customer_id) AS active_90d
FROM dim_date LEFT JOIN silver_orders ON order_date BETWEEN date - 89 AND date
GROUP BY date
