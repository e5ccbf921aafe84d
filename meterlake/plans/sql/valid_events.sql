-- Bronze events that pass all three quality rules, measures after defaults.
WITH {valid}
SELECT event_id, org_id, service, usage_date, value_num, cost_usd_increment, requests, cpu_hours,
       storage_gb_hours, genai_tokens, carbon_kg
FROM valid
