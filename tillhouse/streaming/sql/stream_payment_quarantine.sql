WITH $layers,
judged AS (
    SELECT *, CASE WHEN NOT coalesce(amount > 0, false) THEN 'bad_amount'
                   WHEN NOT EXISTS (FROM silver_orders o WHERE o.order_id = p.order_id) THEN 'no_order' END AS reason
    FROM raw_payments p
)
SELECT * EXCLUDE (reason), if(reason IS NULL, 'accepted', 'quarantined') AS route, reason FROM judged
