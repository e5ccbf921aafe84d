-- Deliveries per arrival day that would be late under each candidate allowed delay.
WITH d AS (
    SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date,
           epoch_us(ingest_ts) - epoch_us(event_ts) AS delay_us
    FROM usage_events
    WHERE event_ts IS NOT NULL
),
c AS (SELECT unnest([1, 2, 6, 24]) AS delay_hours)
SELECT ingest_date, CAST(delay_hours AS INTEGER) AS delay_hours,
       count(*) AS rows,
       count(*) FILTER (WHERE delay_us > delay_hours * 3600000000) AS late_rows,
       count(*) FILTER (WHERE delay_us < 0) AS future_rows,
       CAST(floor(max(delay_us) / 60000000.0) AS BIGINT) AS max_delay_minutes
FROM d CROSS JOIN c
GROUP BY ingest_date, delay_hours
