WITH $layers,
filled AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fact_order_items)
SELECT column_name, row_count, row_count - present AS null_count, row_count = present AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)
