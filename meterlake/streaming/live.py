"""Streams fed by the usage feed or by the Bronze zone the ingest stream writes.

Bronze is the stream bus: it holds each kept event once, in a file whose name never changes, so downstream streams (live metrics,
anomaly alerts, the serving table) need no dedup of their own and can run with Spark's stateful
operators: watermarked window aggregation, plain keyed aggregation in update mode, or an
append-only file sink, whose log makes every alert appear exactly once across restarts.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import exact_sum, utc_date
from ..operators.anomaly import flag_cost_anomaly
from ..operators.quality import flag_rules, keep_valid, normalise_usage
from ..schemas import MART_KEYS
from ..sources.versioned import PartedTable, file_system
from .available import adaptively, run_available
from .ingest import BRONZE_SCHEMA, DELIVERED_EVENT_SCHEMA, EventIngest, LakePaths, ingest_usage_stream, read_bronze, read_delivery_stream


def bronze_stream(spark: SparkSession, lake_root: str, with_late: bool = False,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Bronze events as a stream; with ``with_late``, the late quarantine too (all kept events)."""
    paths = LakePaths(lake_root)

    def zone(path: str) -> DataFrame:
        fs, folder = file_system(spark, path)
        fs.mkdirs(folder)  # a stream may start before the ingest has written anything
        reader = spark.readStream.schema(BRONZE_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(path)

    kept = zone(paths.bronze_events)
    return kept.unionByName(zone(paths.late)) if with_late else kept


def dedup_within_watermark(sdf: DataFrame, delay: str = "1 hour", key: str = "event_id",
                           event_time: str = "event_ts") -> DataFrame:
    """Bounded-state dedup: an id is forgotten once the watermark passes its event time.

    Rows without event time cannot be placed against the watermark and are left out (the ingest
    rejects them); rows without id are never merged. A repeat arriving after its id was evicted is
    emitted again, the price of bounded state.
    """
    timed = sdf.filter(F.col(event_time).isNotNull()).withWatermark(event_time, delay)
    keyed = timed.filter(F.col(key).isNotNull()).dropDuplicatesWithinWatermark([key])
    return keyed.unionByName(timed.filter(F.col(key).isNull()))


def run_dedup_within_watermark(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                               delay: str = "1 hour", fmt: str = "parquet",
                               files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing files through :func:`dedup_within_watermark` into a Parquet sink."""
    out = dedup_within_watermark(read_delivery_stream(spark, landing, fmt=fmt, files_per_trigger=files_per_trigger), delay)
    run_available(spark, out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(out.schema).parquet(sink)


def final_watermark(spark: SparkSession, landing: str, checkpoint: str, delay: str = "1 hour",
                    fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """The event-time watermark the feed reaches once consumed, and the rows that moved it.

    The stream tracks ``max(event_ts) - delay`` at millisecond precision; a windowed count keeps a
    stateful step in the plan so the final no-data batch reports the last watermark. Rows are
    counted in the landing folder once the stream has read all of it.
    """
    timed = read_delivery_stream(spark, landing, fmt=fmt, files_per_trigger=files_per_trigger).filter(
        F.col("event_ts").isNotNull())
    counted = timed.withWatermark("event_ts", delay).groupBy(F.window("event_ts", "1 hour")).count()
    query = run_available(spark, counted.writeStream.format("noop").outputMode("append"), checkpoint)
    progress = [json.loads(p.json) if hasattr(p, "json") else p for p in query.recentProgress]
    landed = spark.read.schema(DELIVERED_EVENT_SCHEMA).format(fmt).load(landing)
    events = landed.filter(F.col("event_ts").isNotNull()).count()
    marks = [p["eventTime"]["watermark"] for p in progress if (p.get("eventTime") or {}).get("watermark")]
    mark = max(marks) if marks else None
    value = dt.datetime.strptime(mark, "%Y-%m-%dT%H:%M:%S.%fZ") if mark else None
    schema = T.StructType([T.StructField("watermark", T.TimestampType()), T.StructField("events_seen", T.LongType())])
    row = spark.createDataFrame([(value, events)], "watermark_text timestamp, events_seen bigint")
    return row.select(F.col("watermark_text").alias("watermark"), "events_seen").to(schema)


def hourly_usage(kept: DataFrame, delay: str = "1 hour", size: str = "1 hour") -> DataFrame:
    """Events, cost and requests per (event-time window, org_id, service) under a watermark."""
    windowed = kept.withWatermark("event_ts", delay).groupBy(
        F.window("event_ts", size).alias("w"), "org_id", "service")
    return windowed.agg(
        F.count(F.lit(1)).alias("events"),
        exact_sum(F.coalesce(F.col("cost_usd_increment"), F.lit(0.0))).alias("cost_usd"),
        exact_sum(F.coalesce(F.col("requests"), F.lit(0.0))).alias("requests"),
    ).select(F.col("w.start").alias("window_start"), "org_id", "service", "events", "cost_usd", "requests")


METRICS_KEYS = ["window_start", "org_id", "service"]


def live_usage_metrics(spark: SparkSession, lake_root: str, table_root: str, checkpoint: str,
                       delay: str = "1 hour", files_per_trigger: int | None = None) -> DataFrame:
    """Keep hourly usage per organisation and service current from the kept events.

    Update mode emits each window whose figures changed in a micro-batch, including windows not
    yet closed; every emitted row is a full total, so upserting it by key (version = batch id) is
    safe to replay. A restart continues the aggregation state from the checkpoint.
    """
    table = PartedTable(spark, table_root, [*METRICS_KEYS, "window_date"], "window_date")
    agg = hourly_usage(bronze_stream(spark, lake_root, with_late=True, files_per_trigger=files_per_trigger), delay)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("window_date", F.to_date("window_start")), version=batch_id)

    run_available(spark, agg.writeStream.outputMode("update").foreachBatch(adaptively(upsert)), checkpoint)
    return table.read().drop("window_date")


def anomaly_alerts(kept: DataFrame, threshold: float, factor: float = 2.0) -> DataFrame:
    """Valid events whose cost (NULL as 0) is above ``factor`` x ``threshold``; NaN counts as above."""
    valid = keep_valid(flag_rules(normalise_usage(kept)))
    flagged = flag_cost_anomaly(valid, threshold, factor).filter(F.col("cost_anomaly_flag"))
    return flagged.select("event_id", "org_id", "service", "event_ts", "cost_usd_increment", "ingest_ts")


def live_anomaly_alerts(spark: SparkSession, lake_root: str, sink: str, checkpoint: str, threshold: float = 1.0,
                        factor: float = 2.0) -> DataFrame:
    """Append an alert per on-time valid event above the threshold; each alert is written once."""
    alerts = anomaly_alerts(bronze_stream(spark, lake_root), threshold, factor)
    run_available(spark, alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(alerts.schema).parquet(sink)


SERVING_USAGE_COLUMNS = MART_KEYS + ["cost_usd", "requests", "genai_tokens", "carbon_kg", "has_cost_anomaly"]


def daily_usage_totals(kept: DataFrame, threshold: float, factor: float = 2.0) -> DataFrame:
    """Serving rows from events: valid events flagged against a fixed threshold, summed per day."""
    valid = keep_valid(flag_rules(normalise_usage(kept)))
    flagged = flag_cost_anomaly(valid, threshold, factor).filter(
        F.col("org_id").isNotNull() & F.col("service").isNotNull())
    return flagged.groupBy(*MART_KEYS).agg(
        exact_sum("cost_usd_increment").alias("cost_usd"),
        exact_sum("requests").alias("requests"),
        exact_sum("genai_tokens").alias("genai_tokens"),
        exact_sum("carbon_kg").alias("carbon_kg"),
        F.bool_or("cost_anomaly_flag").alias("has_cost_anomaly"),
    )


def stream_to_serving(spark: SparkSession, lake_root: str, table_root: str, checkpoint: str, threshold: float = 0.0,
                      factor: float = 2.0, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the serving usage table current: per micro-batch, upsert the days whose totals changed.

    The totals live in the aggregation's state store (one row per org, service and day), so a
    micro-batch emits only the days it touched; the upsert publishes version ``batch_id``, built on
    the newest version before it, so a replayed batch rewrites the same version identically. A version
    holds only the days that its micro-batch changed.
    """
    table = PartedTable(spark, table_root, MART_KEYS, "usage_date")
    totals = daily_usage_totals(bronze_stream(spark, lake_root, files_per_trigger=files_per_trigger), threshold, factor)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*SERVING_USAGE_COLUMNS), version=batch_id)

    run_available(spark, totals.writeStream.outputMode("update").foreachBatch(adaptively(upsert)), checkpoint)
    return table.read()


def run_usage_streams(spark: SparkSession, landing: str, lake_root: str, alert_threshold: float = 1.0, fmt: str = "parquet",
                      files_per_trigger: int | None = None, body: type[EventIngest] = EventIngest) -> None:
    """Take in the landing files present, then bring the serving table and the cost alerts up to date with Bronze.

    Each stream has its own checkpoint under the lake root. When the ingest fails, the two others still serve what
    Bronze holds by then, and the failure is raised afterwards; the next run takes up all three where they stopped.
    """
    paths, checkpoints = LakePaths(lake_root), f"{lake_root}/_checkpoints"
    try:
        ingest_usage_stream(spark, landing, lake_root, f"{checkpoints}/ingest_usage", fmt, files_per_trigger, body=body)
    finally:
        with ThreadPoolExecutor(1) as pool:  # both only read Bronze
            alerts = pool.submit(inheritable_thread_target(spark)(live_anomaly_alerts), spark, lake_root, paths.alerts,
                                 f"{checkpoints}/alerts", alert_threshold)
            stream_to_serving(spark, lake_root, f"{paths.serving}/live_usage", f"{checkpoints}/live_usage")
        alerts.result()


def streamed_by_day(spark: SparkSession, lake_root: str) -> DataFrame:
    """For each event day in Bronze, what :func:`run_usage_streams` made of it: events, served cost and requests, and alerts.

    Set beside the figures of the feed itself, it shows whether each event counts once in every place.
    """
    paths = LakePaths(lake_root)
    day = utc_date("event_ts").alias("usage_date")
    events = read_bronze(spark, lake_root).groupBy(day).agg(F.count(F.lit(1)).alias("bronze_events"))
    served = PartedTable(spark, f"{paths.serving}/live_usage", MART_KEYS, "usage_date").read()
    if served is None:
        served = spark.createDataFrame([], "usage_date date, cost_usd double, requests double")
    served = served.groupBy("usage_date").agg(exact_sum("cost_usd").alias("served_cost_usd"), exact_sum("requests").alias("served_requests"))
    alerts = spark.read.schema("event_ts timestamp").parquet(paths.alerts).groupBy(day).agg(F.count(F.lit(1)).alias("alerts"))
    none = lambda c, zero: F.coalesce(c, F.lit(zero)).alias(c)
    return events.join(served, "usage_date", "left").join(alerts, "usage_date", "left").select(
        "usage_date", "bronze_events", none("served_cost_usd", 0.0), none("served_requests", 0.0), none("alerts", 0))
