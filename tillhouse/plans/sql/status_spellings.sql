SELECT status, count(*) AS row_count, lower(trim(status, ' ')) AS normalized FROM raw_shipments GROUP BY status
