SELECT * FROM raw_shipments WHERE lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late')
