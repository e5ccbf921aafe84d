-- Text measure as a number (',' read as '.', plain decimals only), UTC usage day, measures
-- defaulted to zero.
WITH t AS (
    SELECT *, regexp_replace(replace(value, ',', '.'), '^\s+|\s+$', '', 'g') AS v_text
    FROM usage_events
)
SELECT event_id, ingest_ts, landing_file,
       CASE WHEN regexp_full_match(v_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(v_text AS DOUBLE) END AS value_num,
       CAST(timezone('UTC', event_ts) AS DATE) AS usage_date,
       coalesce(cost_usd_increment, 0.0) AS cost_usd_increment,
       coalesce(requests, 0.0) AS requests,
       coalesce(cpu_hours, 0.0) AS cpu_hours,
       coalesce(storage_gb_hours, 0.0) AS storage_gb_hours,
       coalesce(genai_tokens, 0.0) AS genai_tokens,
       coalesce(carbon_kg, 0.0) AS carbon_kg
FROM t
