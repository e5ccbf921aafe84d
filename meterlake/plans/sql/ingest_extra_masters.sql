-- Rows read, distinct keys and rows without a key, per further extract.
SELECT 'cloud_resources' AS table_name, count(*) AS rows_read, count(DISTINCT resource_id) AS rows_written, count(*) FILTER (WHERE resource_id IS NULL) AS null_keys
FROM cloud_resources
UNION ALL
SELECT 'support_tickets' AS table_name, count(*) AS rows_read, count(DISTINCT ticket_id) AS rows_written, count(*) FILTER (WHERE ticket_id IS NULL) AS null_keys
FROM support_tickets
UNION ALL
SELECT 'nps_surveys' AS table_name, count(*) AS rows_read, count(DISTINCT survey_id) AS rows_written, count(*) FILTER (WHERE survey_id IS NULL) AS null_keys
FROM nps_surveys
UNION ALL
SELECT 'marketing_touches' AS table_name, count(*) AS rows_read, count(DISTINCT touch_id) AS rows_written, count(*) FILTER (WHERE touch_id IS NULL) AS null_keys
FROM marketing_touches
