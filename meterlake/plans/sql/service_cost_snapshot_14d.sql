-- Cost per organisation and service over the 14 days ending 2026-05-31.
WITH {valid},
{silver},
{gold}
SELECT org_id, DATE '2026-05-31' AS as_of_date, service, CASE WHEN count(*) FILTER (WHERE isnan(daily_cost_usd) OR isinf(daily_cost_usd)) > 0 THEN sum(daily_cost_usd) ELSE CAST(sum(CAST(CASE WHEN isfinite(daily_cost_usd) THEN daily_cost_usd END AS DECIMAL(38, 10))) AS DOUBLE) END AS cost_14d_usd
FROM gold
WHERE org_id IS NOT NULL AND service IS NOT NULL
  AND usage_date BETWEEN DATE '2026-05-18' AND DATE '2026-05-31'
GROUP BY org_id, service
