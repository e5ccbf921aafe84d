-- Where every delivered line went: Bronze, late, rejected or dropped repeat.
WITH timed AS (
    SELECT *,
           event_id IS NOT NULL
           AND row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, landing_file) > 1 AS is_repeat
    FROM usage_events
    WHERE event_ts IS NOT NULL
)
SELECT (SELECT count(*) FROM usage_events) AS input_rows,
       (SELECT count(*) FROM usage_events WHERE event_ts IS NULL) AS rejected_rows,
       count(*) FILTER (WHERE is_repeat) AS repeat_rows,
       count(*) FILTER (WHERE NOT is_repeat AND event_ts < ingest_ts - INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE NOT is_repeat AND NOT (event_ts < ingest_ts - INTERVAL 1 HOUR)) AS bronze_rows,
       count(*) FILTER (WHERE NOT is_repeat AND NOT (event_ts < ingest_ts - INTERVAL 1 HOUR)
                        AND event_id IS NULL) AS null_id_rows
FROM timed
