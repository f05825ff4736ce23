SELECT payment_id, amount, TRY_CAST(amount::VARCHAR AS DECIMAL(10, 2)) AS money FROM raw_payments
