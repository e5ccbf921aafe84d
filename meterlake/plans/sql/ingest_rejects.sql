-- Every delivery without an event time, repeats included.
SELECT event_id, org_id, service, ingest_ts, landing_file, 'event_ts_null' AS reason
FROM usage_events
WHERE event_ts IS NULL
