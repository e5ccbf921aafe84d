-- Bronze events that fail any quality rule, with every failed rule named.
WITH {valid}
SELECT event_id, org_id, service, usage_date, cost_usd_increment, unit, value_num,
       rule_event_id_ok, rule_cost_ok, rule_unit_ok,
       concat_ws(';',
           CASE WHEN NOT rule_event_id_ok THEN 'event_id_null' END,
           CASE WHEN NOT rule_cost_ok THEN 'cost_lt_-0.01' END,
           CASE WHEN NOT rule_unit_ok THEN 'unit_null_with_value' END) AS quality_issue
FROM checked
WHERE NOT (rule_event_id_ok AND rule_cost_ok AND rule_unit_ok)
