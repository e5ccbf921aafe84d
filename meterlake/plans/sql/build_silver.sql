-- Silver events: valid, flagged and enriched with the organisation profile.
WITH {valid},
{silver}
SELECT event_id, org_id, service, usage_date, value_num, cost_usd_increment, requests, cpu_hours,
       storage_gb_hours, genai_tokens, carbon_kg, cost_anomaly_flag, region, plan
FROM silver
