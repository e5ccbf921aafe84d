-- Gold days above 1.5 times their series' discrete 90th percentile.
WITH {valid},
{silver},
{gold},
ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY org_id, service ORDER BY daily_cost_usd
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           ceil(CAST('0.9' AS DECIMAL(12, 9)) * count(*) OVER (PARTITION BY org_id, service)) AS need
    FROM gold
),
with_p AS (
    SELECT *, min(daily_cost_usd) FILTER (WHERE le >= need) OVER (PARTITION BY org_id, service) AS threshold
    FROM ranked
)
SELECT org_id, service, usage_date, daily_cost_usd, threshold,
       CASE WHEN threshold <> 0 THEN daily_cost_usd / threshold END AS score,
       coalesce(daily_cost_usd > 1.5 * threshold, FALSE) AS is_anomaly
FROM with_p
