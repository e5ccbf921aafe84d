-- Daily measure sums per organisation, service and day over Silver events.
WITH {valid},
{silver},
{gold}
SELECT org_id, service, usage_date, daily_cost_usd, requests, genai_tokens, carbon_kg, cpu_hours,
       storage_gb_hours, has_cost_anomaly
FROM features
