WITH runs AS (
    (WITH $layers_before(2023-01-01), $stages SELECT 1 AS run_id, * FROM stages)
    UNION ALL
    (WITH $layers, $stages SELECT 2, * FROM stages)
)
SELECT run_id, table_name, replace(stage, 'rules', 'clean') AS step,
       lag(row_count) OVER (PARTITION BY run_id, table_name ORDER BY runs.step) AS rows_before, row_count AS rows_after
FROM runs WHERE stage <> 'latest'
QUALIFY rows_before IS NOT NULL
