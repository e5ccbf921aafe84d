"""Streaming ingest of the usage feed into Bronze, late quarantine and rejects.

The feed is a folder of landing files read as a stream. Each micro-batch goes through one
``foreachBatch`` call that writes all three sinks, so the feed is scanned once:

* rows without event time go to rejects;
* within the batch, the earliest delivery of each id is picked with a window (a streaming
  ``dropDuplicates`` would keep an arbitrary one of two deliveries in the same batch);
* ids already kept by earlier batches are dropped. The stream keeps every id it has seen as keyed
  state on local disk, saved to the checkpoint by its changes, so a batch costs what its own rows
  cost, however long the history is, and repeats stay dropped across restarts however late they come;
* kept rows are split by lateness into Bronze and late quarantine.

Every sink is partitioned by ``ingest_date`` and ``batch_id``, and a batch's files are written once
(see ``sources/batches.py``): a batch that is replayed after a stop completes what is missing, so
streams that read Bronze see each row once. Rows without id are never merged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedup import drop_seen, mark_first_of_new
from ..operators.ingest import BRONZE_COLUMNS, REJECT_COLUMNS, reject_timeless, with_delivery_lineage
from ..operators.quality import late_flag
from ..schemas import DELIVERED_EVENT_SCHEMA
from ..sources.batches import staged_batches, write_batch
from ..sources.versioned import child_dirs, path_exists
from .available import adaptively, run_available


def read_delivery_stream(spark: SparkSession, path: str, schema: T.StructType = DELIVERED_EVENT_SCHEMA,
                         fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream under a fixed schema, oldest file first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def with_new_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The stream ``rows``, and for each of ``ids`` (a column ``new_id`` of the same stream) that comes for the first time a row with only that.

    Which of several deliveries in a micro-batch is kept isn't left to the state: it only tells new ids.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")  # counting them looks up each id once more
    return rows.withColumn("new_id", F.lit(None).cast("string")).unionByName(ids.dropDuplicates(["new_id"]), allowMissingColumns=True)


def event_ids(events: DataFrame) -> DataFrame:
    """``new_id`` of the events that have an id and an event time."""
    return events.filter(F.col("event_ts").isNotNull() & F.col("event_id").isNotNull()).select(F.col("event_id").alias("new_id"))


class LakePaths:
    """Folder layout of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze_events = f"{self.root}/bronze/usage_events"
        self.late = f"{self.root}/quarantine/late_data"
        self.rejects = f"{self.root}/quarantine/ingest_rejects"
        self.batches = f"{self.root}/bronze/_ingest_batches"
        self.silver_events = f"{self.root}/silver/usage_enriched"
        self.daily_features = f"{self.root}/silver/daily_features"
        self.quality = f"{self.root}/quarantine/silver_quality"
        self.gold = f"{self.root}/gold/org_daily_usage_by_service"
        self.masters_quarantine = f"{self.root}/quarantine/masters"
        self.serving = f"{self.root}/serving"
        self.alerts = f"{self.root}/alerts/cost"
        self.cost_summaries = f"{self.root}/silver/cost_summaries"

    def bronze_master(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def master_null_keys(self, name: str) -> str:
        return f"{self.root}/quarantine/null_keys/{name}"


BRONZE_SCHEMA = T.StructType(
    [f for f in DELIVERED_EVENT_SCHEMA.fields if f.name not in ("ingest_ts", "landing_file")]
    + [T.StructField("is_late_data", T.BooleanType()), T.StructField("ingest_ts", T.TimestampType()),
       T.StructField("source_file", T.StringType()), T.StructField("ingest_date", T.DateType()),
       T.StructField("batch_id", T.LongType())]
)
REJECT_SCHEMA = T.StructType(
    [f for f in DELIVERED_EVENT_SCHEMA.fields if f.name not in ("ingest_ts", "landing_file")]
    + [T.StructField("reason", T.StringType()), T.StructField("ingest_ts", T.TimestampType()),
       T.StructField("source_file", T.StringType()), T.StructField("ingest_date", T.DateType()),
       T.StructField("batch_id", T.LongType())]
)


class EventIngest:
    """The ``foreachBatch`` body of the usage-feed ingest."""

    def __init__(self, spark: SparkSession, lake_root: str, allowed_hours: float = 1.0, source: str = "landing_file",
                 clock: str = "ingest_ts"):
        self.spark, self.paths = spark, LakePaths(lake_root)
        self.allowed_hours, self.source, self.clock = allowed_hours, source, clock

    def _marker(self, batch_id: int) -> str:
        return f"{self.paths.batches}/batch_id={batch_id}"

    def _refreshed_ids(self) -> DataFrame | None:
        """``event_id`` of rows that refreshes added beside the stream, in batches numbered below zero."""
        parts = [self.spark.read.schema(BRONZE_SCHEMA).parquet(path).filter((F.col("batch_id") < 0) & F.col("event_id").isNotNull()).select("event_id")
                 for path in (self.paths.bronze_events, self.paths.late) if any(b < 0 for b in staged_batches(self.spark, path))]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch of :func:`with_new_ids`."""
        if path_exists(self.spark, f"{self._marker(batch_id)}/_SUCCESS"):
            batch.write.format("noop").mode("overwrite").save()  # the next batch needs this one's state
            return
        rows = mark_first_of_new(batch, clock=self.clock, tie=self.source).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.count()  # fills the cache, as sinks that fill it at the same time would each compute the rows
            first = rows.filter("is_first")
            refreshed = self._refreshed_ids()
            if refreshed is not None:
                first = drop_seen(first, refreshed)
            kept = (with_delivery_lineage(first, self.source)
                    .withColumn("is_late_data", late_flag("event_ts", self.clock, self.allowed_hours))
                    .select(*BRONZE_COLUMNS))
            write = inheritable_thread_target(batch.sparkSession)(write_batch)
            with ThreadPoolExecutor(3) as pool:  # late and rejected ones are few, and their many small files needn't wait for the others
                sinks = [pool.submit(write, reject_timeless(rows).select(*REJECT_COLUMNS), self.paths.rejects, batch_id),
                         pool.submit(write, kept.filter(~F.col("is_late_data")), self.paths.bronze_events, batch_id),
                         pool.submit(write, kept.filter(F.col("is_late_data")), self.paths.late, batch_id)]
            for sink in sinks:
                sink.result()
            self.record(rows, batch_id)
        finally:
            rows.unpersist()

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Note a batch as done, with the number of its rows and their latest event time."""
        stats = rows.agg(F.count(F.lit(1)).alias("rows_in"), F.max("event_ts").alias("max_event_ts"))
        stats.coalesce(1).write.mode("overwrite").parquet(self._marker(batch_id))


def ingest_usage_stream(spark: SparkSession, landing: str, lake_root: str, checkpoint: str,
                        fmt: str = "parquet", files_per_trigger: int | None = None, allowed_hours: float = 1.0,
                        schema: T.StructType = DELIVERED_EVENT_SCHEMA, body: type[EventIngest] = EventIngest) -> StreamingQuery:
    """Ingest the landing files present into Bronze, late quarantine and rejects, then stop.

    A rerun with the same checkpoint resumes after the last committed batch and adds nothing when
    no new file has landed.
    """
    deliveries = read_delivery_stream(spark, landing, schema, fmt, files_per_trigger)
    stream = with_new_ids(deliveries, event_ids(deliveries))
    return run_available(spark, stream.writeStream.foreachBatch(adaptively(body(spark, lake_root, allowed_hours))), checkpoint)


def read_bronze(spark: SparkSession, lake_root: str) -> DataFrame:
    return _read_or_empty(spark, LakePaths(lake_root).bronze_events, BRONZE_SCHEMA)


def read_late(spark: SparkSession, lake_root: str) -> DataFrame:
    return _read_or_empty(spark, LakePaths(lake_root).late, BRONZE_SCHEMA)


def read_rejects(spark: SparkSession, lake_root: str) -> DataFrame:
    return _read_or_empty(spark, LakePaths(lake_root).rejects, REJECT_SCHEMA)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if child_dirs(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
