-- First delivery of every event id (smallest ingest_ts, then landing_file) among rows that carry
-- an event time; rows without an id are all kept.
SELECT event_id, org_id, service, event_ts, value, unit, cost_usd_increment, ingest_ts, landing_file
FROM usage_events
WHERE event_ts IS NOT NULL
QUALIFY event_id IS NULL
     OR row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, landing_file) = 1
