WITH $layers
SELECT order_id, customer_id, order_date, row_number() OVER w AS order_number,
       (order_date - lag(order_date) OVER w)::INT AS gap_days,
       CASE WHEN order_number = 1 THEN 'first' WHEN gap_days > 180 THEN 'won_back' ELSE 'repeat' END AS kind
FROM silver_orders WHERE order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
