-- Bronze: kept first deliveries that arrived within an hour of their event time.
WITH {bronze}
SELECT event_id, org_id, user_id, resource_id, service, event_ts, schema_version, value, unit,
       cost_usd_increment, requests, cpu_hours, storage_gb_hours, genai_tokens, carbon_kg,
       FALSE AS is_late_data, ingest_ts, landing_file AS source_file,
       CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date
FROM bronze
