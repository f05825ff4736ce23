WITH $layers
SELECT order_id, o.order_date AS date_text, reading AS order_date, year(reading)::INT AS year,
       month(reading)::INT AS month, day(reading)::INT AS day, quarter(reading)::INT AS quarter
FROM raw_orders o LEFT JOIN date_readings r ON r.date_text = o.order_date
