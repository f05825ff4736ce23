WITH $layers
SELECT * FROM dim_products
