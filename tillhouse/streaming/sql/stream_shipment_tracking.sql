WITH reports AS (
    SELECT shipment_id, lower(trim(status, ' ')) AS word, ingestion_timestamp AS reported
    FROM raw_shipments WHERE word IN ('shipped', 'late', 'delivered')
)
SELECT shipment_id, first(word ORDER BY reported DESC, word) AS status, max(reported) AS last_report_at,
       min(reported) FILTER (word = 'shipped') AS shipped_at, min(reported) FILTER (word = 'delivered') AS delivered_at,
       bool_or(word = 'late') AS ever_late,
       delivered_at IS NULL AND last_report_at < (SELECT max(reported) FROM reports) - INTERVAL 336 HOUR AS stalled
FROM reports GROUP BY shipment_id
