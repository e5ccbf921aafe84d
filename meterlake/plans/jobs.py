"""Composed lake jobs: masters to Bronze, Bronze to Silver and Gold, Gold to serving, and the whole run.

Jobs hand data to each other only through the zones they write under one lake root, so each job
can be rerun alone, and a written zone cuts the lineage the next job would otherwise recompute.
Row counts of written zones are read back from their Parquet footers, never by rescanning rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_date
from ..operators.anomaly import COST_SUMMARY, cost_summaries, threshold_by_day
from ..operators.dedup import dedup_by_key, drop_seen, has_null_key
from ..operators.ingest import BRONZE_COLUMNS
from ..operators.marts import org_daily_usage_by_service, service_cost_snapshot
from ..operators.quality import flag_rules, load_rules, validate_master
from ..operators.silver import Silver, build_silver
from ..schemas import CORE_MASTERS, EXTRA_MASTERS, GOLD_COLUMNS, MART_KEYS, TableSpec
from ..sources.batches import complete_batch, write_batch
from ..sources.files import add_lineage, overwrite_partitions, read_csv_typed, read_zone, replace_partitions, write_zone
from ..sources.versioned import PartedTable, VersionedTable, child_dirs
from ..streaming.ingest import LakePaths, ingest_usage_stream, read_bronze
from ..streaming.raw import ingest_raw_event_lines, read_raw_bronze
from ..workspace import new_run_dir

_MART_KEYS = "org_id string, service string, usage_date date, daily_cost_usd double, requests double, genai_tokens double, carbon_kg double, "
GOLD_SCHEMA = _MART_KEYS + "has_cost_anomaly boolean"
FEATURES_SCHEMA = _MART_KEYS + "cpu_hours double, storage_gb_hours double, has_cost_anomaly boolean"
COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()), T.StructField("null_keys", T.LongType()),
])


def ingest_master(df: DataFrame, spec: TableSpec, lake_root: str, source: str | None = None) -> tuple:
    """Load one master into Bronze: lineage, one row per non-NULL key, NULL keys quarantined.

    Returns (rows_read, rows_written, null_keys). The written counts are read back from the two
    zones just written, which Parquet answers from file footers without scanning rows.
    """
    paths = LakePaths(lake_root)
    spark = df.sparkSession
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    src = F.lit(source) if source else F.lit(spec.name)
    keyed, null_keyed = dedup_by_key(add_lineage(typed, source=src), spec.keys)
    bronze, quarantine = paths.bronze_master(spec.name), paths.master_null_keys(spec.name)
    write_zone(keyed, bronze, "ingest_date")
    write_zone(null_keyed, quarantine, "ingest_date")
    rows_read = typed.count()
    written = read_zone(spark, bronze, keyed.schema).count()
    null_keys = read_zone(spark, quarantine, null_keyed.schema).count()
    return int(rows_read), int(written), int(null_keys)


def ingest_masters(spark: SparkSession, tables: Mapping[str, DataFrame], lake_root: str,
                   specs: tuple[TableSpec, ...] = CORE_MASTERS) -> DataFrame:
    """Load every registered master into Bronze, replacing the previous load.

    One row per master: rows read, rows written (distinct non-NULL keys) and rows set aside for a
    NULL key part. A rerun writes the same content again, not twice as much.
    """
    load = inheritable_thread_target(spark)(lambda spec: (spec.name, *ingest_master(tables[spec.name], spec, lake_root)))
    with ThreadPoolExecutor(4) as pool:  # masters are small, so most of the time goes into starting jobs
        counts = list(pool.map(load, specs))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def ingest_extra_masters(spark: SparkSession, tables: Mapping[str, DataFrame], lake_root: str) -> DataFrame:
    """Resources, tickets, surveys and marketing touches, loaded like the core masters."""
    return ingest_masters(spark, tables, lake_root, EXTRA_MASTERS)


def validate_masters(tables: Mapping[str, DataFrame], lake_root: str) -> DataFrame:
    """Load only the master rows that meet every rule into Bronze, and set the others aside with their reasons.

    Returns the quarantine: ``table_name``, ``row_key`` and ``reasons`` of every failing row.
    """
    specs, quarantine = {s.name: s for s in CORE_MASTERS + EXTRA_MASTERS}, None
    for name, rows in tables.items():
        valid, failed = validate_master(rows, name)
        ingest_master(valid, specs[name], lake_root)
        quarantine = failed if quarantine is None else quarantine.unionByName(failed)
    path = f"{LakePaths(lake_root).masters_quarantine}/failed_rules"
    write_zone(quarantine, path, "table_name")
    return read_zone(quarantine.sparkSession, path, quarantine.schema).select(*quarantine.columns)


LOAD_SCHEMA = "table_name string, rows_read bigint, rows_rejected bigint, rows_repeated bigint, rows_loaded bigint"


def load_master_file(spark: SparkSession, path: str, spec: TableSpec, lake_root: str) -> tuple[str, int, int, int, int]:
    """Load one CSV extract into Bronze: rows that break a rule go to quarantine, one valid row per key goes on.

    A row's ``ingest_ts`` is the time its file was written, so loading the same files again writes the
    same rows. Returns the counts of :func:`load_master_files`.
    """
    paths, rules = LakePaths(lake_root), load_rules(spec.name, spec.keys)
    rows = add_lineage(read_csv_typed(spark, path, spec.schema), clock=F.col("_metadata.file_modification_time"))
    rows = rows.withColumns({f.name: F.nullif(F.col(f.name), F.lit("")) for f in spec.schema.fields if f.dataType == T.StringType()})
    flagged = flag_rules(rows, rules).withColumnRenamed("quality_issue", "reasons").drop(*[r.flag for r in rules])
    rejected = flagged.filter(F.col("reasons").isNotNull())
    loaded, _ = dedup_by_key(flagged.filter(F.col("reasons").isNull()).drop("reasons"), spec.keys)
    bronze, quarantine = paths.bronze_master(spec.name), f"{paths.masters_quarantine}/{spec.name}"
    write_zone(loaded, bronze, "ingest_date")
    write_zone(rejected, quarantine, "ingest_date")
    n_read = rows.count()
    n_loaded = read_zone(spark, bronze, loaded.schema).count()
    n_rejected = read_zone(spark, quarantine, rejected.schema).count()
    return spec.name, n_read, n_rejected, n_read - n_rejected - n_loaded, n_loaded


def load_master_files(spark: SparkSession, landing: str, lake_root: str,
                      specs: tuple[TableSpec, ...] = CORE_MASTERS + EXTRA_MASTERS) -> DataFrame:
    """Load the CSV extracts under ``landing`` (a folder or file named after each table) into Bronze.

    One row per table: rows read, rejected with reasons, repeated (valid rows beyond the first of their
    key) and loaded.
    """
    return spark.createDataFrame([load_master_file(spark, f"{landing}/{s.name}", s, lake_root) for s in specs], LOAD_SCHEMA)


def read_bronze_master(spark: SparkSession, lake_root: str, spec: TableSpec) -> DataFrame:
    """A loaded master: one row per key, possibly none."""
    lineage = [T.StructField("ingest_ts", T.TimestampType()), T.StructField("source_file", T.StringType()),
               T.StructField("ingest_date", T.DateType())]
    return read_zone(spark, LakePaths(lake_root).bronze_master(spec.name), T.StructType(spec.schema.fields + lineage))


def run_silver(spark: SparkSession, lake_root: str, orgs: DataFrame | None = None,
               threshold: float | None = None, bronze: DataFrame | None = None) -> Silver:
    """Bronze events and orgs to Silver events, daily features and the quality quarantine.

    Silver events and daily features are partitioned by ``usage_date``, the quarantine by
    ``ingest_date``; each write replaces its zone. Daily features are computed from the written
    Silver events, so the dedup, threshold and join are not run twice. ``bronze`` defaults to the
    events that the usage-feed ingest wrote.
    """
    from ..operators.marts import daily_features
    from ..schemas import ORGS

    paths = LakePaths(lake_root)
    bronze = read_bronze(spark, lake_root) if bronze is None else bronze
    loaded = orgs is None
    orgs = read_bronze_master(spark, lake_root, ORGS) if loaded else orgs
    silver = build_silver(bronze.select(*BRONZE_COLUMNS), orgs, threshold, one_row_per_org=loaded)
    write_zone(silver.events, paths.silver_events, "usage_date")
    events = read_zone(spark, paths.silver_events, silver.events.schema)
    write_zone(daily_features(events), paths.daily_features, "usage_date")
    write_zone(silver.quarantine, paths.quality, "ingest_date")
    return Silver(events=events, features=read_zone(spark, paths.daily_features, silver.features.schema),
                  quarantine=read_zone(spark, paths.quality, silver.quarantine.schema), threshold=silver.threshold)


def run_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Daily features to the Gold mart, partitioned by ``usage_date``, replacing the previous one."""
    paths = LakePaths(lake_root)
    write_zone(org_daily_usage_by_service(read_zone(spark, paths.daily_features, FEATURES_SCHEMA)), paths.gold, "usage_date")
    return read_gold(spark, lake_root)


def read_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_zone(spark, LakePaths(lake_root).gold, GOLD_SCHEMA).select(*GOLD_COLUMNS)


def run_lake_from_files(spark: SparkSession, events: str, masters: str, lake_root: str,
                        files_per_trigger: int | None = None, name_col: str | None = None) -> DataFrame:
    """The lake's main flow from landing files: JSON Lines events and CSV masters to the Gold usage mart.

    The event files are read as a stream whose checkpoint lies under the root, so a second run reads
    only new files; masters and the later zones are replaced with the same rows.
    """
    load_master_files(spark, masters, lake_root, CORE_MASTERS)
    ingest_raw_event_lines(spark, events, lake_root, f"{lake_root}/_checkpoints/raw_events",
                           files_per_trigger=files_per_trigger, name_col=name_col)
    run_silver(spark, lake_root, bronze=read_raw_bronze(spark, lake_root).withColumnRenamed("file_name", "source_file"))
    return run_gold(spark, lake_root)


@dataclass
class Published:
    usage: DataFrame
    snapshot: DataFrame
    left_out: int


def serving_projection(gold: DataFrame) -> DataFrame:
    """Gold rows with both serving keys present, ``daily_cost_usd`` renamed ``cost_usd``."""
    return (gold.filter(F.col("org_id").isNotNull() & F.col("service").isNotNull())
            .select(*MART_KEYS, F.col("daily_cost_usd").alias("cost_usd"), "requests", "genai_tokens",
                    "carbon_kg", "has_cost_anomaly"))


def add_cost_summaries(spark: SparkSession, lake_root: str, valid: DataFrame, batch_id: int) -> DataFrame:
    """Store a summary of the costs of ``valid`` for each of their days, and return the threshold as of every day on record.

    Earlier events aren't read again: their days' summaries are merged with the new ones. Adding a batch twice counts it once.
    """
    path = LakePaths(lake_root).cost_summaries
    write_batch(cost_summaries(valid), path, batch_id, ("usage_date",))
    return threshold_by_day(spark.read.schema(COST_SUMMARY).parquet(path))


def publish_serving(spark: SparkSession, gold: DataFrame, serving_root: str, as_of: dt.date,
                    days: int | None = 14) -> Published:
    """Upsert the usage table by (org_id, service, usage_date) and the top-services snapshot by
    (org_id, as_of_date, service); rows with a NULL key are left out and counted."""
    left = Observation()
    counted = gold.observe(left, F.count_if(F.col("org_id").isNull() | F.col("service").isNull()).alias("n"))
    usage = PartedTable(spark, f"{serving_root}/org_daily_usage_by_service", MART_KEYS, "usage_date")
    usage.upsert(serving_projection(counted))
    snapshot = VersionedTable(spark, f"{serving_root}/org_top_services_14d", ["org_id", "as_of_date", "service"])
    published = usage.read().withColumnRenamed("cost_usd", "daily_cost_usd")
    snapshot.upsert(service_cost_snapshot(published, as_of, days))
    return Published(usage=usage.read(), snapshot=snapshot.read(), left_out=int(left.get["n"] or 0))


#: Business marts: the column that their Gold zone is partitioned by and the key of their serving table.
BUSINESS_MARTS = {
    "revenue_by_org_month": ("month", ["org_id", "month"]),
    "cost_anomaly_mart": ("anomaly_date", ["org_id", "service", "anomaly_date"]),
    "tickets_by_org_date": ("ticket_date", ["org_id", "ticket_date", "severity"]),
    "genai_tokens_by_org_date": ("usage_date", ["org_id", "usage_date"]),
}


def store_mart(mart: DataFrame, path: str, by: str) -> DataFrame:
    """Write a mart partitioned by ``by``, replacing the previous one, and read it back.

    Text is kept in the rows too and partitioned by a copy, as a folder name can't tell '' from NULL.
    """
    if mart.schema[by].dataType != T.StringType():
        write_zone(mart, path, by)
        return read_zone(mart.sparkSession, path, mart.schema).select(*mart.columns)
    write_zone(mart.withColumn(f"{by}_part", F.col(by)), path, f"{by}_part")
    return read_zone(mart.sparkSession, path, T.StructType([*mart.schema.fields, T.StructField(f"{by}_part", T.StringType())])).select(
        *mart.columns)


@dataclass
class PublishedMart:
    gold: DataFrame
    serving: DataFrame
    left_out: int


def publish_business_marts(marts: Mapping[str, DataFrame], lake_root: str) -> dict[str, PublishedMart]:
    """Store each mart of :data:`BUSINESS_MARTS` in Gold and upsert it into the serving table of its name.

    Rows with a NULL in their key stay in Gold; ``left_out`` counts them.
    """
    published = {}
    for name, mart in marts.items():
        by, keys = BUSINESS_MARTS[name]
        gold = store_mart(mart, f"{lake_root}/gold/{name}", by)
        table = VersionedTable(mart.sparkSession, f"{LakePaths(lake_root).serving}/{name}", keys)
        table.upsert(gold.filter(~has_null_key(keys)))
        published[name] = PublishedMart(gold, table.read(), gold.filter(has_null_key(keys)).count())
    return published


@dataclass
class LakeRun:
    masters: DataFrame
    gold: DataFrame
    threshold: float
    published: Published | None


def run_lake(spark: SparkSession, masters: Mapping[str, DataFrame], landing: str, lake_root: str,
             fmt: str = "parquet", files_per_trigger: int | None = None, serving_as_of: dt.date | None = None) -> LakeRun:
    """Masters and event ingest side by side, then Silver, Gold and optionally serving, in order, under one root.

    The event stream's checkpoint lives under the root, so a second run over the same input
    resumes it and adds no rows; every batch zone is replaced with the same content.
    """
    paths = LakePaths(lake_root)
    with ThreadPoolExecutor(1) as pool:
        loaded = pool.submit(inheritable_thread_target(spark)(ingest_masters), spark, masters, lake_root)
        ingest_usage_stream(spark, landing, lake_root, f"{lake_root}/_checkpoints/ingest_usage", fmt, files_per_trigger)
    counts = loaded.result()
    silver = run_silver(spark, lake_root)
    gold = run_gold(spark, lake_root)
    published = None
    if serving_as_of is not None:
        published = publish_serving(spark, gold, paths.serving, serving_as_of)
    return LakeRun(masters=counts, gold=gold, threshold=silver.threshold, published=published)


def zone_counts(spark: SparkSession, lake_root: str, masters: DataFrame) -> DataFrame:
    """Row counts of every dataset a full run writes (the masters from their load counts)."""
    from ..streaming.ingest import read_late, read_rejects

    paths = LakePaths(lake_root)
    names = {"orgs": "bronze_orgs", "org_users": "bronze_users", "billing_monthly": "bronze_billing"}
    master_rows = masters.filter(F.col("table_name").isin(*names)).select(
        F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])[F.col("table_name")].alias("dataset"),
        F.col("rows_written").alias("rows"))
    zones = [
        ("bronze_events", read_bronze(spark, lake_root)),
        ("late_events", read_late(spark, lake_root)),
        ("ingest_rejects", read_rejects(spark, lake_root)),
        ("silver_events", read_zone(spark, paths.silver_events)),
        ("quality_rejects", read_zone(spark, paths.quality)),
        ("daily_features", read_zone(spark, paths.daily_features)),
        ("gold", read_zone(spark, paths.gold)),
    ]
    out = master_rows
    for name, df in zones:
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    return out.select("dataset", F.col("rows").cast("bigint"))


def rerun_diff(before: DataFrame, after: DataFrame, cols: list[str] = GOLD_COLUMNS) -> DataFrame:
    """Surplus copies between two multisets of rows: ``before_only`` and ``after_only``."""
    both = before.select(*cols, F.lit(1).alias("_n")).unionByName(after.select(*cols, F.lit(-1).alias("_n")))
    surplus = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    copies = surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n"))))
    return copies.select(F.when(F.col("_n") > 0, "before_only").otherwise("after_only").alias("side"), *cols)


# --- incremental refresh -------------------------------------------------------------------------

def refresh_mart_incremental(spark: SparkSession, increment: DataFrame, lake_root: str, threshold: float,
                             orgs: DataFrame) -> DataFrame:
    """Fold a delivery increment into Bronze, Silver and Gold, rewriting only the days it touches.

    Deliveries (a landing file and arrival time) already ingested are skipped and repeats of ids
    already kept are dropped, so replaying an increment changes nothing. A refresh that stopped
    before Gold was written is completed by the next one. The anomaly threshold is held fixed.
    Touched days are recomputed from all of their Bronze events, old and new, so the result equals
    a full rebuild with the same threshold; every other partition is left as it was.
    """
    from ..operators.ingest import sort_deliveries
    from ..operators.silver import valid_events
    from ..streaming.ingest import read_late, read_rejects

    paths = LakePaths(lake_root)
    marks = f"{paths.root}/refreshes"
    for batch in set(child_dirs(spark, f"{marks}/started")) - set(child_dirs(spark, f"{marks}/done")):
        for zone in (paths.bronze_events, paths.late, paths.rejects):
            complete_batch(spark, zone, int(batch))
    bronze, late = read_bronze(spark, lake_root), read_late(spark, lake_root)
    delivery = ["source_file", "ingest_ts"]  # a landing file can grow, so its name alone doesn't tell
    ingested = (bronze.select(*delivery).unionByName(late.select(*delivery))
                .unionByName(read_rejects(spark, lake_root).select(*delivery)).distinct())
    new_files = increment.join(ingested, (increment["landing_file"] == ingested["source_file"])
                               & (increment["ingest_ts"] == ingested["ingest_ts"]), "left_anti")
    seen = bronze.select("event_id").unionByName(late.select("event_id")).filter(F.col("event_id").isNotNull())
    split = sort_deliveries(new_files)
    kept = split.kept.persist(StorageLevel.DISK_ONLY)  # read twice to drop what was seen before
    fresh = drop_seen(kept, seen)
    batch_id = min([0, *(int(b) for b in child_dirs(spark, f"{marks}/started"))]) - 1  # the stream counts up from 0
    mark = lambda state, batch: spark.range(1).write.mode("overwrite").parquet(f"{marks}/{state}/{batch}")
    mark("started", batch_id)
    fresh = fresh.persist()
    try:
        write_batch(fresh.filter(~F.col("is_late_data")), paths.bronze_events, batch_id)
        write_batch(fresh.filter(F.col("is_late_data")), paths.late, batch_id)
        write_batch(split.rejects, paths.rejects, batch_id)
    finally:
        fresh.unpersist()
        kept.unpersist()
    bronze = read_bronze(spark, lake_root)
    unfinished = sorted(set(child_dirs(spark, f"{marks}/started")) - set(child_dirs(spark, f"{marks}/done")))
    touched = valid_events(bronze.filter(F.col("batch_id").isin([int(b) for b in unfinished]))).select("usage_date").distinct()
    days = sorted(r["usage_date"] for r in touched.collect())
    if not days:
        for batch in unfinished:
            mark("done", batch)
        return read_gold(spark, lake_root)
    _rebuild_days(spark, lake_root, days, threshold, orgs)
    for batch in unfinished:
        mark("done", batch)
    return read_gold(spark, lake_root)


def _rebuild_days(spark: SparkSession, lake_root: str, days: list[dt.date], threshold: float, orgs: DataFrame) -> None:
    """Recompute Silver, features and Gold of ``days`` from all of their events; other partitions stay.

    Late events count too once :func:`recover_late_events` has run on the lake.
    """
    from ..operators.anomaly import flag_cost_anomaly
    from ..operators.enrich import enrich_with_org
    from ..operators.marts import daily_features
    from ..operators.silver import valid_events

    paths = LakePaths(lake_root)
    in_days = (F.col("event_ts") >= F.lit(dt.datetime.combine(days[0], dt.time()))) & (
        F.col("event_ts") < F.lit(dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time())))
    day_events = valid_events(_countable_events(spark, lake_root).filter(in_days)).filter(F.col("usage_date").isin(days))
    events = enrich_with_org(flag_cost_anomaly(day_events, threshold), orgs)
    overwrite_partitions(events, paths.silver_events, "usage_date")
    features = daily_features(read_zone(spark, paths.silver_events).filter(F.col("usage_date").isin(days)))
    overwrite_partitions(features, paths.daily_features, "usage_date")
    overwrite_partitions(org_daily_usage_by_service(features), paths.gold, "usage_date")


def _countable_events(spark: SparkSession, lake_root: str) -> DataFrame:
    from ..streaming.ingest import read_late

    bronze = read_bronze(spark, lake_root)
    recovered = "late_recovered" in child_dirs(spark, f"{lake_root}/refreshes")
    return bronze.unionByName(read_late(spark, lake_root)) if recovered else bronze


def recover_late_events(spark: SparkSession, lake_root: str, threshold: float, orgs: DataFrame) -> DataFrame:
    """Bring quarantined late events back into Gold by recomputing the days they belong to.

    Days are rebuilt from all of their events, so running it again changes nothing. Late events that
    break a rule go to the quality quarantine, whose arrival days are rewritten whole. The anomaly
    threshold is held fixed.
    """
    from ..operators.silver import quality_quarantine, valid_events
    from ..streaming.ingest import read_late

    late = read_late(spark, lake_root)
    spark.range(1).write.mode("overwrite").parquet(f"{lake_root}/refreshes/late_recovered")
    arrivals = [r["ingest_date"] for r in quality_quarantine(late).select("ingest_date").distinct().collect()]
    if arrivals:
        arrived = _countable_events(spark, lake_root).filter(F.col("ingest_date").isin(arrivals))
        overwrite_partitions(quality_quarantine(arrived.select(*BRONZE_COLUMNS)), LakePaths(lake_root).quality, "ingest_date")
    days = sorted(r["usage_date"] for r in valid_events(late).select("usage_date").distinct().collect())
    if days:
        _rebuild_days(spark, lake_root, days, threshold, orgs)
    return read_gold(spark, lake_root)


def reprocess_days(spark: SparkSession, deliveries: DataFrame, lake_root: str, orgs: DataFrame, threshold: float, first: dt.date,
                   last: dt.date, min_cost: float = 0.0) -> DataFrame:
    """Derive the days ``first`` to ``last`` again from the feed under a changed cost rule, and return the Gold mart.

    Only these days change in Silver, daily features and Gold, and only their events in the quality quarantine, which is kept by day of
    arrival. Bronze stays as it is, and the anomaly threshold is held fixed. A second run changes nothing.
    """
    from ..operators.enrich import enrich_with_org
    from ..operators.ingest import sort_deliveries
    from ..operators.marts import daily_features
    from ..operators.anomaly import flag_cost_anomaly
    from ..operators.quality import event_rules, keep_valid, normalise_usage, quarantine_invalid

    paths, rules = LakePaths(lake_root), event_rules(min_cost)
    run = new_run_dir(spark, "reprocess")
    in_range = F.col("usage_date").between(F.lit(first), F.lit(last))
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    wanted = utc_date("event_ts").between(F.lit(first), F.lit(last))
    checked = flag_rules(normalise_usage(sort_deliveries(deliveries, wanted=wanted).bronze), rules).filter(in_range)
    write_zone(checked, f"{run}/checked")
    checked = read_zone(spark, f"{run}/checked", checked.schema)

    events = enrich_with_org(flag_cost_anomaly(keep_valid(checked, rules), threshold), orgs)
    replace_partitions(events, paths.silver_events, "usage_date", days)
    features = daily_features(read_zone(spark, paths.silver_events, events.schema).filter(in_range))
    replace_partitions(features, paths.daily_features, "usage_date", days)
    replace_partitions(org_daily_usage_by_service(features), paths.gold, "usage_date", days)

    rejected = quarantine_invalid(checked, rules)
    held = read_zone(spark, paths.quality, rejected.schema)
    arrivals = sorted(r[0] for r in held.filter(in_range).select("ingest_date").union(rejected.select("ingest_date")).distinct().collect())
    others = held.filter(F.col("ingest_date").isin(arrivals) & ~F.coalesce(in_range, F.lit(False)))
    write_zone(others.unionByName(rejected), f"{run}/quarantine")  # a zone can't be read while it is replaced
    replace_partitions(read_zone(spark, f"{run}/quarantine", rejected.schema), paths.quality, "ingest_date", arrivals)
    return read_gold(spark, lake_root)
