SELECT d::DATE AS date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, monthname(d) AS month_name,
       dayname(d) AS day_name, quarter(d)::INT AS quarter, strftime(d, '%Y-%m') AS year_month
FROM (
    SELECT unnest(generate_series(min(ingestion_timestamp)::DATE, max(ingestion_timestamp)::DATE, INTERVAL 1 DAY)) AS d
    FROM raw_orders
)
