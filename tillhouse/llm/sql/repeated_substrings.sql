WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest([{'place': place, 'content': bytes[place + 1:place + 50]} FOR place IN range(n_bytes - 49)],
                          recursive := true)
    FROM texts
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
-- What stays lies before a repeated window or before the end of the text, and after the window before that.
gaps AS (
    SELECT doc_id, place, is_end, lag(place + 50) OVER (PARTITION BY doc_id ORDER BY place) AS since
    FROM (SELECT doc_id, place, false AS is_end FROM repeats UNION ALL SELECT doc_id, n_bytes, true FROM texts)
    QUALIFY since IS NULL OR since < place
)
SELECT doc_id, n_bytes, (n_bytes - sum(place - coalesce(since, 0)))::BIGINT AS n_removed,
       count(*) FILTER (NOT is_end) AS n_spans,
       sha256(unhex(string_agg(hex(bytes[coalesce(since, 0) + 1:place]), '' ORDER BY place))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id, n_bytes
