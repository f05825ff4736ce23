WITH $layers,
earlier AS (WITH $layers_before(2024-02-12) FROM fact_order_items),
differing AS ((FROM earlier EXCEPT FROM fact_order_items) UNION (FROM fact_order_items EXCEPT FROM earlier)),
months AS (
    SELECT order_month, count(*) FILTER (side = 'old') AS rows_before, count(*) FILTER (side = 'new') AS rows_after,
           coalesce(sum(total_price) FILTER (side = 'new'), 0)::DECIMAL(20, 2) AS revenue_after,
           count(*) FILTER (side = 'differs') AS differences
    FROM (SELECT 'old' AS side, * FROM earlier UNION ALL SELECT 'new', * FROM fact_order_items
          UNION ALL SELECT 'differs', * FROM differing)
    GROUP BY order_month
)
SELECT * EXCLUDE (differences),
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'
            WHEN differences = 0 THEN 'untouched' ELSE 'replaced' END AS action
FROM months
