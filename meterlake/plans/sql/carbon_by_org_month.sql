-- Monthly carbon per organisation and service, with its share of the organisation's month.
WITH {valid},
{silver},
{gold},
per AS (
    SELECT org_id, strftime(usage_date, '%Y-%m') AS month, service, CASE WHEN count(*) FILTER (WHERE isnan(carbon_kg) OR isinf(carbon_kg)) > 0 THEN sum(carbon_kg) ELSE CAST(sum(CAST(CASE WHEN isfinite(carbon_kg) THEN carbon_kg END AS DECIMAL(38, 10))) AS DOUBLE) END AS carbon_kg
    FROM gold WHERE org_id IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT org_id, month, CASE WHEN count(*) FILTER (WHERE isnan(carbon_kg) OR isinf(carbon_kg)) > 0 THEN sum(carbon_kg) ELSE CAST(sum(CAST(CASE WHEN isfinite(carbon_kg) THEN carbon_kg END AS DECIMAL(38, 10))) AS DOUBLE) END AS total FROM per GROUP BY ALL
)
SELECT p.org_id, p.month, p.service, p.carbon_kg,
       CASE WHEN t.total != 0 THEN p.carbon_kg / t.total END AS share
FROM per p JOIN totals t ON p.org_id = t.org_id AND p.month = t.month
