-- One organisation's compute cost anomalies, March to May 2026, newest first.
WITH {valid},
{silver},
{gold},
scored AS (
    SELECT org_id, service, usage_date, daily_cost_usd,
           CASE WHEN stddev_samp(daily_cost_usd) OVER s <> 0
                THEN (daily_cost_usd - avg(daily_cost_usd) OVER s) / stddev_samp(daily_cost_usd) OVER s
           END AS score
    FROM gold
    WINDOW s AS (PARTITION BY org_id, service)
),
anomalies AS (
    SELECT org_id, service, usage_date AS anomaly_date, daily_cost_usd, score, 'zscore' AS method
    FROM scored
    WHERE coalesce(NOT isnan(score) AND abs(score) > 3.0, FALSE) AND org_id IS NOT NULL AND service IS NOT NULL
)
SELECT anomaly_date, daily_cost_usd, score, method
FROM anomalies
WHERE org_id = 'org_b64d935aa4b7' AND service = 'compute'
  AND anomaly_date BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
ORDER BY anomaly_date DESC
