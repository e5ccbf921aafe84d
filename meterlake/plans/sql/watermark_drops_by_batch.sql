-- Deliveries per landing file, and those at or before the watermark of a stream that reads one file per micro-batch.
WITH files AS (
    SELECT landing_file, max(event_ts) AS latest, count(*) AS deliveries,
           row_number() OVER (ORDER BY min(ingest_ts), landing_file) - 1 AS batch
    FROM usage_events
    GROUP BY landing_file
),
batches AS (
    SELECT landing_file, batch, deliveries,
           date_trunc('millisecond', max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)) - INTERVAL 1 HOUR AS watermark
    FROM files
)
SELECT b.landing_file, b.batch, b.watermark, b.deliveries, count(*) FILTER (WHERE e.event_ts <= b.watermark) AS dropped_deliveries
FROM batches b JOIN usage_events e USING (landing_file)
GROUP BY ALL
