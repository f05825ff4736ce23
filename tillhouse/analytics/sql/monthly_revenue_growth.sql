WITH $layers,
months AS (
    SELECT year_month, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(qty), 0)::BIGINT AS units, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM dim_date LEFT JOIN fact_order_items ON order_date = date GROUP BY year_month
)
SELECT *, (sum(revenue) OVER (PARTITION BY year_month[:4] ORDER BY year_month))::DECIMAL(20, 2) AS revenue_ytd,
       revenue::DOUBLE / nullif(lag(revenue, 1) OVER (ORDER BY year_month), 0) AS month_ratio,
       revenue::DOUBLE / nullif(lag(revenue, 12) OVER (ORDER BY year_month), 0) AS year_ratio
FROM months
