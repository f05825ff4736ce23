WITH $layers,
paid AS (
    SELECT s.order_id, min(r.ingestion_timestamp) AS paid_at
    FROM silver_payments s JOIN raw_payments r USING (payment_id) GROUP BY ALL
),
sent AS (
    SELECT s.order_id, min(r.ingestion_timestamp) FILTER (lower(trim(r.status, ' ')) = 'shipped') AS shipped_at,
           min(r.ingestion_timestamp) FILTER (lower(trim(r.status, ' ')) = 'delivered') AS delivered_at
    FROM silver_shipments s JOIN raw_shipments r USING (shipment_id) GROUP BY ALL
),
returned AS (
    SELECT order_id, min(r.ingestion_timestamp) AS returned_at
    FROM silver_returns JOIN silver_order_items USING (order_item_id) JOIN raw_returns r USING (return_id) GROUP BY ALL
)
SELECT order_id, store_id, order_date, paid_at, shipped_at, delivered_at, returned_at,
       (delivered_at::DATE - order_date)::INT AS days_to_delivery,
       CASE WHEN returned_at IS NOT NULL THEN 'returned' WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage
FROM silver_orders LEFT JOIN paid USING (order_id) LEFT JOIN sent USING (order_id) LEFT JOIN returned USING (order_id)
