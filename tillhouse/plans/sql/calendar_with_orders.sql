WITH $layers
SELECT *, (SELECT count(*) FROM silver_orders WHERE order_date = date) AS order_count FROM dim_date
