SELECT customer_id, count(*) AS row_count FROM raw_orders GROUP BY customer_id
