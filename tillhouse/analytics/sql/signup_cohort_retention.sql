WITH $layers,
cohorts AS (
    SELECT signup_month, count(*) AS cohort_size,
           unnest(generate_series(0, date_diff('month', min(signup_date), DATE '2024-01-31')))::INT AS months_since
    FROM dim_customers WHERE signup_month BETWEEN '2020-01' AND '2024-01' GROUP BY signup_month
),
purchases AS (
    SELECT signup_month, date_diff('month', signup_date, order_date) AS months_since, customer_id, total_price
    FROM fact_order_items JOIN dim_customers USING (customer_id)
),
cells AS (
    SELECT signup_month, cohorts.months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM cohorts LEFT JOIN purchases USING (signup_month, months_since)
    GROUP BY signup_month, cohorts.months_since, cohort_size
)
SELECT *, (sum(revenue) OVER (PARTITION BY signup_month ORDER BY months_since))::DECIMAL(20, 2) AS cumulative_revenue
FROM cells
