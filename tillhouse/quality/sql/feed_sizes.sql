WITH $layers
SELECT table_name, row_count, row_count > 0 AS passed FROM table_totals WHERE layer = 'bronze'
