SELECT DISTINCT order_id, o.ingestion_timestamp AS order_loaded_at, payment_id,
       p.ingestion_timestamp AS payment_loaded_at,
       (p.ingestion_timestamp::DATE - o.ingestion_timestamp::DATE)::INT AS lag_days
FROM raw_orders o JOIN raw_payments p USING (order_id)
WHERE (amount > 0 OR isnan(amount))
  AND p.ingestion_timestamp BETWEEN o.ingestion_timestamp - INTERVAL 2 DAY AND o.ingestion_timestamp + INTERVAL 7 DAY
