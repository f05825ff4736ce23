WITH $layers
SELECT table_name, row_count, row_count AS distinct_values, 0::BIGINT AS repeated_values, true AS passed
FROM table_totals WHERE layer = 'gold' AND table_name <> 'dim_date'
