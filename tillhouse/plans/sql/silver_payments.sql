WITH $layers
SELECT * FROM silver_payments
