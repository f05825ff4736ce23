-- Holds when rows reach the stream in the order in which they were loaded.
WITH $layers,
routed AS (
    SELECT *, ingestion_timestamp::DATE AS loaded_on, coalesce(abs(loaded_on - reading) <= 3, false) AS on_time,
           max(loaded_on) OVER () - reading > 3 AS closed,
           row_number() OVER (ORDER BY ingestion_timestamp, customer_id NULLS FIRST, store_id NULLS FIRST,
                                       order_date NULLS FIRST, promotion_id NULLS FIRST) AS age
    FROM raw_orders LEFT JOIN date_readings ON date_text = order_date
),
deciding AS (
    SELECT min(age) AS age, true AS counts
    FROM routed r
    WHERE on_time AND NOT EXISTS (
        FROM routed n WHERE n.order_id = r.order_id AND n.on_time AND n.age > r.age AND n.loaded_on - r.reading <= 3
    )
    GROUP BY order_id
)
SELECT reading AS order_date, CASE WHEN reading IS NULL THEN 'no_date' WHEN closed THEN 'closed' ELSE 'open' END AS state,
       count(counts) AS order_count, count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (NOT on_time) AS correction_rows
FROM routed LEFT JOIN deciding USING (age)
GROUP BY 1, 2
