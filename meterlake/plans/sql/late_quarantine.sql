-- Kept first deliveries whose event time is more than one hour before their arrival.
WITH kept AS (
    SELECT *
    FROM usage_events
    WHERE event_ts IS NOT NULL
    QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, landing_file) = 1
)
SELECT event_id, org_id, service, event_ts, cost_usd_increment, ingest_ts, landing_file,
       TRUE AS is_late_data, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date
FROM kept
WHERE event_ts < ingest_ts - INTERVAL 1 HOUR
