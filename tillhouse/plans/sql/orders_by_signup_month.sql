WITH $layers
SELECT signup_month, count(*) AS order_count, min(order_date) AS first_order, max(order_date) AS last_order
FROM silver_orders JOIN dim_customers USING (customer_id) GROUP BY signup_month
