WITH $layers
SELECT * FROM latest_payments
