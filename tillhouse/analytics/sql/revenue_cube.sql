WITH $layers
SELECT grouping(year, category_id, city)::INT AS level, year, category_id, city, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(qty)::BIGINT AS units,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, year(order_date)::INT AS year FROM sales JOIN dim_customers USING (customer_id))
GROUP BY CUBE (year, category_id, city) HAVING count(*) > 0
