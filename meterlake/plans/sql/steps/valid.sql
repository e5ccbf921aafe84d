{bronze},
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
)
