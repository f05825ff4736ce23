WITH $layers
SELECT order_month, category_id, count(*) AS line_count, sum(qty)::BIGINT AS units,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
FROM sales GROUP BY ALL
