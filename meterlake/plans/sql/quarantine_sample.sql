-- The first ten Bronze events that fail a quality rule, by id, reasons, service and organisation.
WITH {valid},
failed AS (
    SELECT event_id, concat_ws(';', CASE WHEN NOT rule_event_id_ok THEN 'event_id_null' END, CASE WHEN NOT rule_cost_ok THEN 'cost_lt_-0.01' END,
                               CASE WHEN NOT rule_unit_ok THEN 'unit_null_with_value' END) AS quality_issue, service, org_id
    FROM checked
    WHERE NOT (rule_event_id_ok AND rule_cost_ok AND rule_unit_ok)
)
SELECT CAST(row_number() OVER (ORDER BY event_id NULLS FIRST, quality_issue, service NULLS FIRST, org_id NULLS FIRST) AS INTEGER) AS rank, *
FROM failed
QUALIFY rank <= 10
