WITH $layers
SELECT f.*, category_id, supplier_id, p.price AS list_price, city, signup_date, signup_month, d.* EXCLUDE (date)
FROM fact_order_items f JOIN dim_products p USING (product_id) JOIN dim_customers USING (customer_id)
LEFT JOIN dim_date d ON date = order_date
