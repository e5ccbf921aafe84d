-- The Gold mart once April was derived again under the rule that an event costs at least 0.
WITH {valid},
{silver},
counted AS (
    SELECT * FROM silver
    WHERE usage_date NOT BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' OR cost_usd_increment >= 0
),
features AS (
    SELECT org_id, service, usage_date,
           CASE WHEN count(*) FILTER (WHERE isnan(cost_usd_increment) OR isinf(cost_usd_increment)) > 0 THEN sum(cost_usd_increment) ELSE CAST(sum(CAST(CASE WHEN isfinite(cost_usd_increment) THEN cost_usd_increment END AS DECIMAL(38, 10))) AS DOUBLE) END AS daily_cost_usd,
           CASE WHEN count(*) FILTER (WHERE isnan(requests) OR isinf(requests)) > 0 THEN sum(requests) ELSE CAST(sum(CAST(CASE WHEN isfinite(requests) THEN requests END AS DECIMAL(38, 10))) AS DOUBLE) END AS requests,
           CASE WHEN count(*) FILTER (WHERE isnan(genai_tokens) OR isinf(genai_tokens)) > 0 THEN sum(genai_tokens) ELSE CAST(sum(CAST(CASE WHEN isfinite(genai_tokens) THEN genai_tokens END AS DECIMAL(38, 10))) AS DOUBLE) END AS genai_tokens,
           CASE WHEN count(*) FILTER (WHERE isnan(carbon_kg) OR isinf(carbon_kg)) > 0 THEN sum(carbon_kg) ELSE CAST(sum(CAST(CASE WHEN isfinite(carbon_kg) THEN carbon_kg END AS DECIMAL(38, 10))) AS DOUBLE) END AS carbon_kg,
           CASE WHEN count(*) FILTER (WHERE isnan(cpu_hours) OR isinf(cpu_hours)) > 0 THEN sum(cpu_hours) ELSE CAST(sum(CAST(CASE WHEN isfinite(cpu_hours) THEN cpu_hours END AS DECIMAL(38, 10))) AS DOUBLE) END AS cpu_hours,
           CASE WHEN count(*) FILTER (WHERE isnan(storage_gb_hours) OR isinf(storage_gb_hours)) > 0 THEN sum(storage_gb_hours) ELSE CAST(sum(CAST(CASE WHEN isfinite(storage_gb_hours) THEN storage_gb_hours END AS DECIMAL(38, 10))) AS DOUBLE) END AS storage_gb_hours,
           bool_or(cost_anomaly_flag) AS has_cost_anomaly
    FROM counted
    GROUP BY org_id, service, usage_date
),
gold AS (
    SELECT org_id, service, usage_date, daily_cost_usd, requests, genai_tokens, carbon_kg, has_cost_anomaly
    FROM features
)
SELECT * FROM gold
