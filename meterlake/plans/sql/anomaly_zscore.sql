-- Z-score of each Gold day within its organisation-service series.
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
)
SELECT *, coalesce(NOT isnan(score) AND abs(score) > 3.0, FALSE) AS is_anomaly
FROM scored
