{revenue},
usage AS (
    SELECT org_id, strftime(usage_date, '%Y-%m') AS month, CASE WHEN count(*) FILTER (WHERE isnan(daily_cost_usd) OR isinf(daily_cost_usd)) > 0 THEN sum(daily_cost_usd) ELSE CAST(sum(CAST(CASE WHEN isfinite(daily_cost_usd) THEN daily_cost_usd END AS DECIMAL(38, 10))) AS DOUBLE) END AS usage_cost_usd
    FROM gold WHERE org_id IS NOT NULL
    GROUP BY ALL
),
overview AS (
    SELECT coalesce(u.org_id, r.org_id) AS org_id, coalesce(u.month, r.month) AS month, u.usage_cost_usd,
           r.revenue_usd, r.net_revenue_usd, r.billed_usd, p.region, p.plan
    FROM usage u
    FULL JOIN revenue r ON u.org_id = r.org_id AND u.month = r.month
    LEFT JOIN org_profile p ON p.org_id = coalesce(u.org_id, r.org_id)
)
