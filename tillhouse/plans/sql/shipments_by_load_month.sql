SELECT *, strftime(ingestion_timestamp, '%Y-%m') AS load_month FROM raw_shipments
