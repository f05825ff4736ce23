WITH $layers
SELECT * FROM silver_orders
