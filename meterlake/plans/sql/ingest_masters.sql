-- Rows read, distinct keys and rows without a whole key, per core master.
SELECT 'orgs' AS table_name, count(*) AS rows_read, count(DISTINCT org_id) AS rows_written, count(*) FILTER (WHERE org_id IS NULL) AS null_keys
FROM orgs
UNION ALL
SELECT 'org_users' AS table_name, count(*) AS rows_read, count(DISTINCT user_id) AS rows_written, count(*) FILTER (WHERE user_id IS NULL) AS null_keys
FROM org_users
UNION ALL
SELECT 'billing_monthly' AS table_name, count(*) AS rows_read, count(DISTINCT CASE WHEN org_id IS NOT NULL AND month IS NOT NULL THEN row(org_id, month) END) AS rows_written, count(*) FILTER (WHERE org_id IS NULL OR month IS NULL) AS null_keys
FROM billing_monthly
