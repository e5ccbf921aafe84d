-- One organisation's daily use of compute in April 2026, newest first.
WITH {valid},
{silver},
{gold}
SELECT usage_date, daily_cost_usd AS cost_usd, requests, genai_tokens, carbon_kg
FROM gold
WHERE org_id = 'org_b64d935aa4b7' AND service = 'compute'
  AND usage_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
ORDER BY usage_date DESC
