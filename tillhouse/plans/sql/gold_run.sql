WITH $layers,
variety(table_name, distinct_keys, months) AS (
    SELECT 'fact_order_items', count(DISTINCT order_item_id), count(DISTINCT order_month) FROM fact_order_items
    UNION ALL SELECT 'dim_products', count(DISTINCT product_id), NULL FROM dim_products
    UNION ALL SELECT 'dim_customers', count(DISTINCT customer_id), count(DISTINCT signup_month) FROM dim_customers
    UNION ALL SELECT 'dim_date', count(DISTINCT date), count(DISTINCT year_month) FROM dim_date
)
SELECT table_name, 'ok' AS status, row_count, distinct_keys, months, money_total::DECIMAL(20, 2) AS money_total
FROM table_totals JOIN variety USING (table_name)
