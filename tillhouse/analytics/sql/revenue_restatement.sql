WITH $layers,
closes AS (SELECT year_month, date + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closed_at FROM dim_date WHERE day = 1),
orders_then AS (
    SELECT year_month, closed_at, order_id, customer_id, order_date
    FROM raw_orders JOIN closes ON ingestion_timestamp < closed_at
    QUALIFY row_number() OVER (PARTITION BY year_month, order_id
        ORDER BY ingestion_timestamp DESC, customer_id DESC NULLS LAST, store_id DESC NULLS LAST,
                 order_date DESC NULLS LAST) = 1
),
products_then AS (
    SELECT year_month, product_id, price AS list_price
    FROM raw_products JOIN closes ON ingestion_timestamp < closed_at
    QUALIFY row_number() OVER (PARTITION BY year_month, product_id
        ORDER BY ingestion_timestamp DESC, category_id DESC NULLS LAST, supplier_id DESC NULLS LAST,
                 price DESC NULLS LAST) = 1
),
lines_then AS (
    SELECT year_month, order_item_id, order_id, product_id, qty, price
    FROM raw_order_items JOIN closes ON ingestion_timestamp < closed_at
    QUALIFY row_number() OVER (PARTITION BY year_month, order_item_id
        ORDER BY ingestion_timestamp DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 qty DESC NULLS LAST, price DESC NULLS LAST) = 1
),
reported AS (
    SELECT year_month, order_item_id,
           coalesce(TRY_CAST(qty::DECIMAL(20, 0) * TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS DECIMAL(10, 2)), 0)
               AS old
    FROM lines_then JOIN orders_then USING (year_month, order_id) JOIN products_then USING (year_month, product_id)
    JOIN (SELECT customer_id, min(ingestion_timestamp) AS known_at FROM raw_customers GROUP BY 1) USING (customer_id)
    JOIN date_readings ON date_text = order_date
    WHERE qty > 0 AND price > 0 AND list_price > 0 AND known_at < closed_at AND strftime(reading, '%Y-%m') = year_month
),
present AS (SELECT order_month AS year_month, order_item_id, coalesce(total_price, 0) AS new FROM fact_order_items)
SELECT year_month, coalesce(sum(old), 0)::DECIMAL(20, 2) AS reported_revenue,
       count(new) FILTER (old IS NULL) AS added_lines,
       coalesce(sum(new) FILTER (old IS NULL), 0)::DECIMAL(20, 2) AS added_revenue,
       count(old) FILTER (new IS NULL) AS removed_lines,
       coalesce(sum(old) FILTER (new IS NULL), 0)::DECIMAL(20, 2) AS removed_revenue,
       coalesce(sum(new - old), 0)::DECIMAL(20, 2) AS corrected_revenue,
       coalesce(sum(new), 0)::DECIMAL(20, 2) AS current_revenue
FROM closes LEFT JOIN (FROM reported FULL JOIN present USING (year_month, order_item_id)) USING (year_month)
GROUP BY year_month
