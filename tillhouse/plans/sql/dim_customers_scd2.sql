WITH starts AS (
    FROM (SELECT customer_id, ingestion_timestamp AS valid_from, max(city) AS city FROM raw_customers GROUP BY ALL)
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w
)
SELECT customer_id, (row_number() OVER w)::INT AS version, city, valid_from, lead(valid_from) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
