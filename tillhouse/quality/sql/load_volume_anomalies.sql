WITH loads(table_name, load_date) AS (
    SELECT 'customers', ingestion_timestamp::DATE FROM raw_customers
    UNION ALL SELECT 'products', ingestion_timestamp::DATE FROM raw_products
    UNION ALL SELECT 'orders', ingestion_timestamp::DATE FROM raw_orders
    UNION ALL SELECT 'order_items', ingestion_timestamp::DATE FROM raw_order_items
    UNION ALL SELECT 'payments', ingestion_timestamp::DATE FROM raw_payments
    UNION ALL SELECT 'shipments', ingestion_timestamp::DATE FROM raw_shipments
    UNION ALL SELECT 'returns', ingestion_timestamp::DATE FROM raw_returns
),
days AS (
    SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
),
daily AS (
    SELECT table_name, load_date, count(loads.load_date) AS row_count
    FROM days LEFT JOIN loads USING (table_name, load_date) GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT if(count(*) = 4, median(e.row_count), NULL) FROM daily e
               WHERE e.table_name = d.table_name AND d.load_date - e.load_date IN (7, 14, 21, 28)) AS baseline
    FROM daily d
)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline' WHEN row_count = 0 THEN 'missing'
               WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 1.75 THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared
