WITH $deliveries
SELECT file_id, feed, data_rows, missing_columns, null_keys, status FROM file_verdicts
