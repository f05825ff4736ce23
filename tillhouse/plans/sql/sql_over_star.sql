WITH $layers
SELECT quarter(order_date)::INT AS quarter, dayname(order_date) AS day_name, category_id, count(*) AS line_count,
       count(DISTINCT customer_id) AS buyers, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(total_price) FILTER (year(signup_date) = 2023), 0)::DECIMAL(20, 2) AS new_customer_revenue
FROM sales JOIN dim_customers USING (customer_id)
WHERE year(order_date) = 2023
GROUP BY ALL
