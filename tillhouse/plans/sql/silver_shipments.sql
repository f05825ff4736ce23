WITH $layers
SELECT * FROM silver_shipments
