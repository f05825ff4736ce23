WITH $layers
SELECT customer_id, city, reading AS signup_date, strftime(reading, '%Y-%m') AS signup_month
FROM raw_customers LEFT JOIN date_readings ON date_text = signup_date
