SELECT file_id, feed, arrived_at, first_value(file_id) OVER w AS first_file_id,
       first_value(arrived_at) OVER w AS first_arrived_at
FROM feed_files WHERE content <> ''
WINDOW w AS (PARTITION BY feed, content ORDER BY arrived_at, file_id)
QUALIFY row_number() OVER w > 1
