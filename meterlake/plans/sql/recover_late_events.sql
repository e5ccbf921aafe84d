-- The Gold mart with late events counted on their days; the anomaly threshold knows on-time events only.
WITH kept AS (
    -- first delivery of each event id among rows with an event time; rows without id all stay
    SELECT *
    FROM usage_events
    WHERE event_ts IS NOT NULL
    QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, landing_file) = 1
),
bronze AS (
    SELECT *, event_ts < ingest_ts - INTERVAL 1 HOUR AS late FROM kept
),
normalised AS (
    SELECT * REPLACE (
               coalesce(cost_usd_increment, 0.0) AS cost_usd_increment,
               coalesce(requests, 0.0) AS requests,
               coalesce(cpu_hours, 0.0) AS cpu_hours,
               coalesce(storage_gb_hours, 0.0) AS storage_gb_hours,
               coalesce(genai_tokens, 0.0) AS genai_tokens,
               coalesce(carbon_kg, 0.0) AS carbon_kg),
           CASE WHEN regexp_full_match(regexp_replace(replace(value, ',', '.'), '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(replace(value, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE)
           END AS value_num,
           CAST(timezone('UTC', event_ts) AS DATE) AS usage_date
    FROM bronze
),
checked AS (
    SELECT *,
           event_id IS NOT NULL AS rule_event_id_ok,
           cost_usd_increment >= -0.01 AS rule_cost_ok,
           value_num IS NULL OR unit IS NOT NULL AS rule_unit_ok
    FROM normalised
),
valid AS (
    SELECT * FROM checked WHERE rule_event_id_ok AND rule_cost_ok AND rule_unit_ok
),
ranked_cost AS (
    SELECT cost_usd_increment AS c,
           row_number() OVER (ORDER BY cost_usd_increment) AS r,
           count(*) OVER () AS n
    FROM valid
    WHERE NOT late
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
),
{gold}
SELECT * FROM gold
