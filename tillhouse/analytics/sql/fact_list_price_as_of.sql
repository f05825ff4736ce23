WITH $layers
SELECT order_item_id, f.product_id, order_date, f.price, p.ingestion_timestamp AS listed_at,
       if(p.price > 0, TRY_CAST(p.price::VARCHAR AS DECIMAL(10, 2)), NULL) AS list_price,
       (list_price - f.price)::DECIMAL(10, 2) AS unit_discount
FROM fact_order_items f
LEFT JOIN raw_products p ON p.product_id = f.product_id AND p.ingestion_timestamp::DATE <= order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY p.ingestion_timestamp DESC,
    category_id DESC NULLS LAST, supplier_id DESC NULLS LAST, p.price DESC NULLS LAST) = 1
