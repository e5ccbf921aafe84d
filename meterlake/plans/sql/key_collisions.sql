-- Event ids delivered more than once, told apart as redeliveries or conflicts.
SELECT event_id,
       count(*) AS deliveries,
       count(DISTINCT (org_id, user_id, resource_id, service, event_ts, schema_version, value, unit,
                       cost_usd_increment, requests, cpu_hours, storage_gb_hours, genai_tokens, carbon_kg)) AS payloads,
       CASE WHEN payloads = 1 THEN 'redelivery' ELSE 'conflict' END AS kind,
       min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts
FROM usage_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
