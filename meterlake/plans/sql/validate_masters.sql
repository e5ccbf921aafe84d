-- Every master row that breaks a rule, with the names of the rules in order.
WITH checked AS (
    SELECT 'orgs' AS table_name, org_id AS row_key, org_id IS NULL AS no_org, coalesce(nps_score NOT BETWEEN -100 AND 100, FALSE) AS off, 'nps_out_of_range' AS rule
    FROM orgs
    UNION ALL
    SELECT 'org_users', user_id, org_id IS NULL, FALSE, NULL FROM org_users
    UNION ALL
    SELECT 'billing_monthly', org_id || '|' || month, org_id IS NULL,
           coalesce(revenue_usd < 0, FALSE) OR coalesce(credits_usd < 0, FALSE) OR coalesce(taxes_usd < 0, FALSE), 'amount_lt_0'
    FROM billing_monthly
    UNION ALL
    SELECT 'nps_surveys', CAST(survey_id AS VARCHAR), org_id IS NULL, coalesce(score NOT BETWEEN 0 AND 10, FALSE), 'score_out_of_range' FROM nps_surveys
)
SELECT table_name, row_key, concat_ws(';', CASE WHEN no_org THEN 'org_id_null' END, CASE WHEN off THEN rule END) AS reasons
FROM checked
WHERE no_org OR off
