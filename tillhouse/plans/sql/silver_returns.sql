WITH $layers
SELECT * FROM silver_returns
