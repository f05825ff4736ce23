WITH $deliveries
SELECT feed, count(*) FILTER (status = 'ok') AS files_loaded, count(*) FILTER (status <> 'ok') AS files_refused,
       coalesce(sum(data_rows) FILTER (status = 'ok'), 0)::BIGINT AS rows_loaded,
       max(arrived_at) FILTER (status = 'ok') AS last_loaded_at
FROM file_verdicts GROUP BY feed
