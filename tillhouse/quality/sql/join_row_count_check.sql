WITH $layers,
lines(layer, matches) AS (
    SELECT 'raw', (SELECT count(*) FROM raw_orders o WHERE o.order_id = i.order_id) FROM raw_order_items i
    UNION ALL
    SELECT 'silver', (SELECT count(*) FROM silver_orders o WHERE o.order_id = i.order_id) FROM silver_order_items i
)
SELECT layer, count(matches) AS expected_rows, coalesce(sum(matches), 0)::BIGINT AS actual_rows,
       count(*) FILTER (matches = 0) AS lost_rows,
       coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS extra_rows, expected_rows = actual_rows AS passed
FROM (VALUES ('raw'), ('silver')) AS layers(layer) LEFT JOIN lines USING (layer)
GROUP BY layer
