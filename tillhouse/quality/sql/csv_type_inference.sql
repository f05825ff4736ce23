WITH $deliveries,
cells AS (
    SELECT file_id, row_no, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell FROM file_lines
),
data_cells AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AS whole, TRY_CAST(cell[:10] AS DATE) IS NOT NULL AS real_day
    FROM cells WHERE row_no > 0 AND cell <> ''
)
SELECT file_id, position, nullif(h.cell, '') AS column_name, count(v.cell) AS value_count,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN bool_and(whole AND TRY_CAST(v.cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND TRY_CAST(v.cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v.cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN')) THEN 'double'
            WHEN bool_and(real_day AND regexp_full_match(v.cell, '\d{4}-\d\d-\d\d')) THEN 'date'
            WHEN bool_and(real_day
                AND regexp_full_match(v.cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) THEN 'timestamp'
            WHEN bool_and(lower(v.cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM cells h LEFT JOIN data_cells v USING (file_id, position)
WHERE h.row_no = 0
GROUP BY file_id, position, h.cell
