-- Monthly usage per organisation region and plan; no profile means NULL region and plan.
WITH {valid},
{silver},
{gold},
per_org AS (
    SELECT org_id, strftime(usage_date, '%Y-%m') AS month,
           CASE WHEN count(*) FILTER (WHERE isnan(daily_cost_usd) OR isinf(daily_cost_usd)) > 0 THEN sum(daily_cost_usd) ELSE CAST(sum(CAST(CASE WHEN isfinite(daily_cost_usd) THEN daily_cost_usd END AS DECIMAL(38, 10))) AS DOUBLE) END AS daily_cost_usd,
           CASE WHEN count(*) FILTER (WHERE isnan(requests) OR isinf(requests)) > 0 THEN sum(requests) ELSE CAST(sum(CAST(CASE WHEN isfinite(requests) THEN requests END AS DECIMAL(38, 10))) AS DOUBLE) END AS requests,
           CASE WHEN count(*) FILTER (WHERE isnan(genai_tokens) OR isinf(genai_tokens)) > 0 THEN sum(genai_tokens) ELSE CAST(sum(CAST(CASE WHEN isfinite(genai_tokens) THEN genai_tokens END AS DECIMAL(38, 10))) AS DOUBLE) END AS genai_tokens,
           CASE WHEN count(*) FILTER (WHERE isnan(carbon_kg) OR isinf(carbon_kg)) > 0 THEN sum(carbon_kg) ELSE CAST(sum(CAST(CASE WHEN isfinite(carbon_kg) THEN carbon_kg END AS DECIMAL(38, 10))) AS DOUBLE) END AS carbon_kg
    FROM gold
    GROUP BY ALL
)
SELECT p.region, p.plan, o.month, count(o.org_id) AS organisations,
       CASE WHEN count(*) FILTER (WHERE isnan(daily_cost_usd) OR isinf(daily_cost_usd)) > 0 THEN sum(daily_cost_usd) ELSE CAST(sum(CAST(CASE WHEN isfinite(daily_cost_usd) THEN daily_cost_usd END AS DECIMAL(38, 10))) AS DOUBLE) END AS cost_usd,
       CASE WHEN count(*) FILTER (WHERE isnan(requests) OR isinf(requests)) > 0 THEN sum(requests) ELSE CAST(sum(CAST(CASE WHEN isfinite(requests) THEN requests END AS DECIMAL(38, 10))) AS DOUBLE) END AS requests,
       CASE WHEN count(*) FILTER (WHERE isnan(genai_tokens) OR isinf(genai_tokens)) > 0 THEN sum(genai_tokens) ELSE CAST(sum(CAST(CASE WHEN isfinite(genai_tokens) THEN genai_tokens END AS DECIMAL(38, 10))) AS DOUBLE) END AS genai_tokens,
       CASE WHEN count(*) FILTER (WHERE isnan(carbon_kg) OR isinf(carbon_kg)) > 0 THEN sum(carbon_kg) ELSE CAST(sum(CAST(CASE WHEN isfinite(carbon_kg) THEN carbon_kg END AS DECIMAL(38, 10))) AS DOUBLE) END AS carbon_kg
FROM per_org o
LEFT JOIN org_profile p ON p.org_id = o.org_id
GROUP BY p.region, p.plan, o.month
