WITH sightings AS (
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_timestamp
        ORDER BY category_id DESC NULLS LAST, supplier_id DESC NULLS LAST, price DESC NULLS LAST) = 1
),
starts AS (
    FROM sightings WINDOW w AS (PARTITION BY product_id ORDER BY ingestion_timestamp)
    QUALIFY row_number() OVER w = 1 OR category_id IS DISTINCT FROM lag(category_id) OVER w
         OR supplier_id IS DISTINCT FROM lag(supplier_id) OVER w OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT product_id, (row_number() OVER w)::INT AS version, category_id, supplier_id, price,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY ingestion_timestamp)
