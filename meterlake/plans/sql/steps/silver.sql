ranked_cost AS (
    SELECT cost_usd_increment AS c,
           row_number() OVER (ORDER BY cost_usd_increment) AS r,
           count(*) OVER () AS n
    FROM valid
),
threshold AS (
    -- smallest cost with at least 99% of valid costs at or below it (NaN sorts last)
    SELECT coalesce(max(c) FILTER (WHERE r = ceil(CAST('0.99' AS DECIMAL(12, 9)) * n)), 0.0) AS t,
           count(*) AS n
    FROM ranked_cost
),
org_profile AS (
    -- one profile per organisation: the smallest (region, plan), NULLs first
    SELECT org_id, region, plan
    FROM orgs
    WHERE org_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY region NULLS FIRST, plan NULLS FIRST) = 1
),
silver AS (
    SELECT v.*, coalesce(v.cost_usd_increment > 2.0 * (SELECT t FROM threshold), FALSE) AS cost_anomaly_flag,
           o.region, o.plan
    FROM valid v LEFT JOIN org_profile o ON v.org_id = o.org_id
)
