SELECT * RENAME (ingestion_timestamp AS first_loaded_at), TIMESTAMP '2024-03-01' AS ingestion_timestamp
FROM raw_products
