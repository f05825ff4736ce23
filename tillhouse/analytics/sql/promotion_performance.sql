WITH $layers,
valued AS (
    SELECT *, (SELECT coalesce(sum(total_price), 0) FROM fact_order_items WHERE order_id = o.order_id) AS worth
    FROM silver_orders o WHERE store_id IS NOT NULL AND order_date IS NOT NULL
),
compared AS (
    SELECT *, avg(worth::DOUBLE) FILTER (promotion_id IS NULL)
              OVER (PARTITION BY store_id, year(order_date), month(order_date)) AS benchmark
    FROM valued
)
SELECT promotion_id, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
       sum(worth)::DECIMAL(20, 2) AS revenue, count(benchmark) AS compared_orders,
       (sum(worth) FILTER (benchmark IS NOT NULL))::DOUBLE / nullif(sum(benchmark), 0) AS value_ratio
FROM compared WHERE promotion_id IS NOT NULL GROUP BY promotion_id
