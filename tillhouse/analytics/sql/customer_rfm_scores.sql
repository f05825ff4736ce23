WITH $layers,
buyers AS (
    SELECT customer_id, (DATE '2024-02-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS spend
    FROM fact_order_items JOIN dim_date ON date = order_date GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
