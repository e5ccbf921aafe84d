-- Rows checked and failed per dataset and rule: Bronze events and all master rows.
WITH {valid},
checks AS (
    SELECT 'usage_events' AS dataset, unnest(['event_id_null', 'cost_lt_-0.01', 'unit_null_with_value']) AS rule,
           unnest([NOT rule_event_id_ok, NOT rule_cost_ok, NOT rule_unit_ok]) AS failed
    FROM checked
    UNION ALL
    SELECT 'orgs', unnest(['org_id_null', 'nps_out_of_range']), unnest([org_id IS NULL, coalesce(nps_score NOT BETWEEN -100 AND 100, FALSE)]) FROM orgs
    UNION ALL
    SELECT 'org_users', 'org_id_null', org_id IS NULL FROM org_users
    UNION ALL
    SELECT 'billing_monthly', unnest(['org_id_null', 'amount_lt_0']),
           unnest([org_id IS NULL, coalesce(revenue_usd < 0, FALSE) OR coalesce(credits_usd < 0, FALSE) OR coalesce(taxes_usd < 0, FALSE)])
    FROM billing_monthly
    UNION ALL
    SELECT 'nps_surveys', unnest(['org_id_null', 'score_out_of_range']), unnest([org_id IS NULL, coalesce(score NOT BETWEEN 0 AND 10, FALSE)]) FROM nps_surveys
)
SELECT dataset, rule, count(*) AS rows_checked, count(*) FILTER (WHERE failed) AS rows_failed
FROM checks
GROUP BY dataset, rule
