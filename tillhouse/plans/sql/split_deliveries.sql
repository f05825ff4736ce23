declarations(feed, declared) AS (
    VALUES ('customers', ['customer_id', 'city', 'signup_date']),
           ('products', ['product_id', 'category_id', 'supplier_id', 'price']),
           ('orders', ['order_id', 'customer_id', 'store_id', 'order_date', 'promotion_id']),
           ('order_items', ['order_item_id', 'order_id', 'product_id', 'qty', 'price']),
           ('payments', ['payment_id', 'order_id', 'amount']),
           ('shipments', ['shipment_id', 'order_id', 'status']),
           ('returns', ['return_id', 'order_item_id', 'refund'])
),
-- Row 0 of a file is its header.
file_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM feed_files)
    )
    WHERE line <> ''
),
headers AS (SELECT file_id, fields AS header FROM file_lines WHERE row_no = 0),
file_verdicts AS (
    SELECT file_id, feed, arrived_at, header, declared, count(row_no) AS data_rows,
           coalesce(array_to_string(list_sort(
               [name FOR name IN declared IF NOT coalesce(list_contains(header, name), false)]), ','), '')
               AS missing_columns,
           CASE WHEN list_contains(header, declared[1])
                THEN count(row_no) FILTER (coalesce(fields[list_position(header, declared[1])], '') = '')
           END AS null_keys,
           CASE WHEN data_rows = 0 THEN 'empty' WHEN missing_columns <> '' THEN 'missing_columns'
                WHEN null_keys > 0 THEN 'null_keys' ELSE 'ok' END AS status
    FROM feed_files JOIN declarations USING (feed)
    LEFT JOIN headers USING (file_id)
    LEFT JOIN (FROM file_lines WHERE row_no > 0) USING (file_id)
    GROUP BY file_id, feed, arrived_at, header, declared
),
-- "cells" holds the declared columns in order, with null for a value that is empty or doesn't fit.
file_records AS (
    SELECT feed, file_id, row_no, arrived_at,
           list(CASE WHEN complete AND fits THEN cell END ORDER BY place) AS cells,
           CASE WHEN NOT complete THEN 'field_count' WHEN NOT bool_and(fits) THEN 'bad_value' END AS problem
    FROM (
        SELECT *, nullif(fields[list_position(header, name)], '') AS cell, len(fields) = len(header) AS complete,
               CASE WHEN cell IS NULL THEN true
                    WHEN suffix(name, '_id')
                        THEN regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
                    WHEN name = 'qty' THEN regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INT) IS NOT NULL
                    WHEN name IN ('price', 'amount', 'refund')
                        THEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN')
                    ELSE true END AS fits
        FROM (
            SELECT *, unnest(declared) AS name, generate_subscripts(declared, 1) AS place
            FROM file_verdicts JOIN file_lines USING (file_id)
            WHERE status = 'ok' AND row_no > 0
        )
    )
    GROUP BY feed, file_id, row_no, arrived_at, complete
)
