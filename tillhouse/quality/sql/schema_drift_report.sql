WITH $deliveries,
variants AS (
    SELECT feed, declared, header AS names, count(*) AS files, min(arrived_at) AS first_seen,
           max(arrived_at) AS last_seen
    FROM file_verdicts WHERE header IS NOT NULL GROUP BY ALL
),
placed AS (SELECT *, [list_position(names, n) FOR n IN declared IF list_contains(names, n)] AS places FROM variants)
SELECT feed, array_to_string(names, ',') AS header, files, first_seen, last_seen,
       coalesce(array_to_string(list_sort([n FOR n IN declared IF NOT list_contains(names, n)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           [n FOR n IN names IF n <> '' AND NOT list_contains(declared, n)])), ','), '') AS extra_columns,
       places <> list_sort(places) AS reordered, len(places) < len(declared) AS breaking
FROM placed
