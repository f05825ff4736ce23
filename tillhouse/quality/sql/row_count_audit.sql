WITH $layers,
$stages
SELECT table_name, stage, row_count,
       coalesce(lag(row_count) OVER (PARTITION BY table_name ORDER BY step) - row_count, 0) AS rows_dropped
FROM stages
