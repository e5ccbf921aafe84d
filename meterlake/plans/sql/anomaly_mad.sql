-- Median-absolute-deviation score of each Gold day within its series.
WITH {valid},
{silver},
{gold},
with_median AS (
    SELECT *, median(daily_cost_usd) OVER (PARTITION BY org_id, service) AS m FROM gold
),
with_mad AS (
    SELECT *, median(abs(daily_cost_usd - m)) OVER (PARTITION BY org_id, service) AS mad FROM with_median
),
scored AS (
    SELECT org_id, service, usage_date, daily_cost_usd,
           CASE WHEN mad <> 0 THEN 0.6745 * (daily_cost_usd - m) / mad END AS score
    FROM with_mad
)
SELECT *, coalesce(abs(score) > 3.5, FALSE) AS is_anomaly
FROM scored
