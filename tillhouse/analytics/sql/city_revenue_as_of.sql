WITH $layers,
sold AS (SELECT order_id, customer_id, order_date, sum(total_price) AS revenue FROM fact_order_items GROUP BY ALL),
homes AS (SELECT customer_id, ingestion_timestamp AS since, max(city) AS home FROM raw_customers GROUP BY ALL),
placed AS (
    SELECT revenue, if(since IS NULL, city, home) AS city_then, city AS city_now
    FROM sold s ASOF LEFT JOIN homes h ON h.customer_id = s.customer_id AND (order_date + 1)::TIMESTAMP > since
    JOIN dim_customers c ON c.customer_id = s.customer_id
)
SELECT city,
       count(*) FILTER (past) AS orders_then, coalesce(sum(revenue) FILTER (past), 0)::DECIMAL(20, 2) AS revenue_then,
       count(*) FILTER (NOT past) AS orders_now,
       coalesce(sum(revenue) FILTER (NOT past), 0)::DECIMAL(20, 2) AS revenue_now
FROM (SELECT city_then AS city, true AS past, revenue FROM placed UNION ALL SELECT city_now, false, revenue FROM placed)
GROUP BY city
