WITH lines AS (
    SELECT ingestion_timestamp::DATE - unnest(range(7))::INT AS window_start, NOT coalesce(price > 0, false) AS no_price,
           NOT coalesce(qty > 0, false) AS no_qty, order_id IS NULL OR product_id IS NULL AS no_parent
    FROM raw_order_items
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (no_price) AS bad_price, count(*) FILTER (no_qty) AS bad_qty,
       count(*) FILTER (no_parent) AS null_reference, count(*) FILTER (no_price OR no_qty OR no_parent) AS bad_rows,
       bad_rows * 20 > row_count AS alert
FROM lines GROUP BY window_start
