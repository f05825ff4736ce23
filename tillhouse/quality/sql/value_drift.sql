WITH numbers(table_name, column_name, loaded, number) AS (
    SELECT 'products', 'price', ingestion_timestamp, price FROM raw_products
    UNION ALL SELECT 'order_items', 'price', ingestion_timestamp, price FROM raw_order_items
    UNION ALL SELECT 'order_items', 'qty', ingestion_timestamp, qty FROM raw_order_items
    UNION ALL SELECT 'payments', 'amount', ingestion_timestamp, amount FROM raw_payments
    UNION ALL SELECT 'returns', 'refund', ingestion_timestamp, refund FROM raw_returns
),
histogram AS (
    SELECT table_name, column_name, loaded::DATE AS day,
           if(number > 0 AND number < 1e15 AND NOT isnan(number), length(bin(floor(number)::BIGINT)), 0) AS magnitude,
           count(*) AS n
    FROM numbers GROUP BY ALL
),
compared AS (
    SELECT d.*, magnitude, sum(if(day = load_date, n, 0)) AS own, sum(if(day < load_date, n, 0)) AS earlier
    FROM (SELECT DISTINCT table_name, column_name, day AS load_date FROM histogram) d
    JOIN histogram USING (table_name, column_name) WHERE load_date - day BETWEEN 0 AND 28 GROUP BY ALL
),
totals AS (
    SELECT table_name, column_name, load_date, sum(own)::BIGINT AS row_count, sum(earlier)::BIGINT AS baseline_rows
    FROM compared GROUP BY ALL
)
SELECT *, coalesce(shift > 0.1 + 2 * sqrt(1 / row_count + 1 / nullif(baseline_rows, 0)), false) AS drifted
FROM (
    SELECT totals.*, sum(abs(own / row_count - earlier / nullif(baseline_rows, 0))) / 2 AS shift
    FROM totals JOIN compared USING (table_name, column_name, load_date) GROUP BY ALL
)
