WITH $layers
SELECT * FROM dim_customers
