-- Bronze events per day and schema version, those without version-2 fields, and the version's share of the day.
WITH {bronze}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS usage_date, schema_version, count(*) AS events,
       count(*) FILTER (WHERE genai_tokens IS NULL OR carbon_kg IS NULL) AS missing_v2_fields,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(timezone('UTC', event_ts) AS DATE)) AS share
FROM bronze
GROUP BY usage_date, schema_version
