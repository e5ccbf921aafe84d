-- Monthly usage cost per organisation against the previous calendar month.
WITH {valid},
{silver},
{gold},
monthly AS (
    SELECT org_id, strftime(usage_date, '%Y-%m') AS month, CASE WHEN count(*) FILTER (WHERE isnan(daily_cost_usd) OR isinf(daily_cost_usd)) > 0 THEN sum(daily_cost_usd) ELSE CAST(sum(CAST(CASE WHEN isfinite(daily_cost_usd) THEN daily_cost_usd END AS DECIMAL(38, 10))) AS DOUBLE) END AS usage_cost_usd
    FROM gold WHERE org_id IS NOT NULL
    GROUP BY ALL
),
with_prev AS (
    SELECT m.*, p.usage_cost_usd AS previous_cost_usd
    FROM monthly m
    LEFT JOIN monthly p
      ON p.org_id = m.org_id
     AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT org_id, month, usage_cost_usd, previous_cost_usd,
       usage_cost_usd - previous_cost_usd AS change_usd,
       CASE WHEN previous_cost_usd != 0 THEN (usage_cost_usd - previous_cost_usd) / previous_cost_usd END AS change_ratio
FROM with_prev
