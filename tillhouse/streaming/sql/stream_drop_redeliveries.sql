SELECT DISTINCT payment_id, order_id, amount FROM raw_payments
