WITH $deliveries
SELECT feed, column_name, count(*) AS files,
       count(*) FILTER (list_contains(string_split(missing_columns, ','), column_name)) AS files_lacking,
       files_lacking = 0 AS passed
FROM (SELECT feed, missing_columns, unnest(declared) AS column_name FROM file_verdicts)
GROUP BY feed, column_name
