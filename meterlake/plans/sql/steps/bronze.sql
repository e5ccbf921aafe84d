kept AS (
    -- first delivery of each event id among rows with an event time; rows without id all stay
    SELECT *
    FROM usage_events
    WHERE event_ts IS NOT NULL
    QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, landing_file) = 1
),
bronze AS (
    SELECT * FROM kept WHERE NOT (event_ts < ingest_ts - INTERVAL 1 HOUR)
)
