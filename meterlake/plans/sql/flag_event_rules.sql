-- The three event rules on every delivery, after normalisation, and the joined names of the
-- failed ones.
WITH t AS (
    SELECT *, regexp_replace(replace(value, ',', '.'), '^\s+|\s+$', '', 'g') AS v_text
    FROM usage_events
),
n AS (
    SELECT *,
           CASE WHEN regexp_full_match(v_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(v_text AS DOUBLE) END AS value_num
    FROM t
),
f AS (
    SELECT event_id, ingest_ts, landing_file,
           event_id IS NOT NULL AS rule_event_id_ok,
           coalesce(cost_usd_increment, 0.0) >= -0.01 AS rule_cost_ok,
           value_num IS NULL OR unit IS NOT NULL AS rule_unit_ok
    FROM n
)
SELECT *,
       nullif(concat_ws(';',
           CASE WHEN NOT rule_event_id_ok THEN 'event_id_null' END,
           CASE WHEN NOT rule_cost_ok THEN 'cost_lt_-0.01' END,
           CASE WHEN NOT rule_unit_ok THEN 'unit_null_with_value' END), '') AS quality_issue
FROM f
