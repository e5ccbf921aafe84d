"""Ready-made jobs over a folder of landing tables, one per question the lake answers.

Each function takes a session and the folder holding the tables as Parquet (``usage_events``,
``orgs``, ``org_users``, ``billing_monthly``, ``cloud_resources``, ``support_tickets``,
``nps_surveys``, ``marketing_touches``, ``raw_event_lines``) and returns a DataFrame. The event
pipeline is applied in its batch form here, which gives the rows the ingest stream gives; jobs
that write zones write them under a new folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import exact_sum
from ..operators import anomaly, audit, enrich, inventory, marts, serving, support
from ..operators.dedup import first_delivery
from ..operators.ingest import sort_deliveries
from ..operators.ingest import ingest_balance as balance_of
from ..operators.quality import flag_rules, normalise_usage
from ..operators import silver as silver_ops
from ..operators.silver import VALID_COLUMNS, build_silver, checked_events, cost_threshold
from ..schemas import CORE_MASTERS, EXTRA_MASTERS, GOLD_COLUMNS, MEASURES
from ..sources.bucketed import BucketedTable
from ..sources.files import detect_schema_drift, parse_event_lines, read_zone, write_zone
from ..sources.versioned import VersionedTable
from ..workspace import new_run_dir, utc
from . import jobs

HOT_ORG = "org_b64d935aa4b7"
AS_OF = dt.date(2026, 5, 31)
INCREMENT_CUT = dt.datetime(2026, 4, 16)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    utc(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written under a new lake root, partitioned by ``by``, and read back: its plan runs once, however often it is used."""
    path = f"{new_run_dir(df.sparkSession, 'lake')}/{name}"
    write_zone(df, path, by)
    return read_zone(df.sparkSession, path, df.schema).select(*df.columns)


def _deliveries(spark: SparkSession, sf_dir: str):
    return sort_deliveries(table(spark, sf_dir, "usage_events"))


# --- Bronze --------------------------------------------------------------------------------------

def dedup_usage_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = table(spark, sf_dir, "usage_events")
    kept = first_delivery(events.filter(F.col("event_ts").isNotNull()))
    return kept.select("event_id", "org_id", "service", "event_ts", "value", "unit", "cost_usd_increment", "ingest_ts",
                       "landing_file")


def late_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    late = stored(_deliveries(spark, sf_dir).late, "quarantine/late_data", "ingest_date")
    return late.select("event_id", "org_id", "service", "event_ts", "cost_usd_increment", "ingest_ts",
                       F.col("source_file").alias("landing_file"), "is_late_data", "ingest_date")


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    rejects = _deliveries(spark, sf_dir).rejects
    return rejects.select("event_id", "org_id", "service", "ingest_ts", F.col("source_file").alias("landing_file"),
                          "reason")


def ingest_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return balance_of(table(spark, sf_dir, "usage_events"))


def bronze_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Bronze rows the ingest stream writes, computed in batch."""
    return _deliveries(spark, sf_dir).bronze


def ingest_masters(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = {s.name: table(spark, sf_dir, s.name) for s in CORE_MASTERS}
    return jobs.ingest_masters(spark, tables, new_run_dir(spark, "lake"))


def ingest_extra_masters(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = {s.name: table(spark, sf_dir, s.name) for s in EXTRA_MASTERS}
    return jobs.ingest_extra_masters(spark, tables, new_run_dir(spark, "lake"))


def validate_masters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Master rows that break a rule, with their reasons; the others are loaded into Bronze."""
    tables = {name: table(spark, sf_dir, name) for name in ("orgs", "org_users", "billing_monthly", "nps_surveys")}
    return jobs.validate_masters(tables, new_run_dir(spark, "lake"))


def schema_version_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.schema_version_by_day(bronze_events(spark, sf_dir))


# --- raw JSON lines ------------------------------------------------------------------------------

def parse_raw_event_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_event_lines(table(spark, sf_dir, "raw_event_lines"))


def upgrade_event_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    parsed = parse_event_lines(table(spark, sf_dir, "raw_event_lines"), renames={"cost_usd": "cost_usd_increment"})
    return parsed.select("file_name", "line_no", "event_id", "schema_version", "cost_usd_increment", "genai_tokens",
                         "carbon_kg")


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return detect_schema_drift(table(spark, sf_dir, "raw_event_lines"))


# --- Silver --------------------------------------------------------------------------------------

def normalised_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = normalise_usage(table(spark, sf_dir, "usage_events"))
    return out.select("event_id", "ingest_ts", "landing_file", "value_num", "usage_date", *MEASURES)


def event_rule_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = flag_rules(normalise_usage(table(spark, sf_dir, "usage_events")))
    return out.select("event_id", "ingest_ts", "landing_file", "rule_event_id_ok", "rule_cost_ok", "rule_unit_ok",
                      "quality_issue")


#: What delivery, lateness and the quality rules of an event are told from.
RULE_FIELDS = ("event_id", "event_ts", "value", "unit", "cost_usd_increment", "ingest_ts", "landing_file")


def valid_with(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Valid events with ``event_id``, ``usage_date``, ``cost_usd_increment`` and ``columns``; others aren't read."""
    events = table(spark, sf_dir, "usage_events")
    events = events.select(*[c for c in events.columns if c in RULE_FIELDS or c in columns])
    return silver_ops.valid_events(sort_deliveries(events).bronze).select("event_id", "usage_date", "cost_usd_increment", *columns)


def valid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver_ops.valid_events(bronze_events(spark, sf_dir)).select(*VALID_COLUMNS)


def quality_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored(silver_ops.quality_quarantine(bronze_events(spark, sf_dir)), "quarantine/silver_quality", "ingest_date").select(
        "event_id", "org_id", "service", "usage_date", "cost_usd_increment", "unit", "value_num",
        "rule_event_id_ok", "rule_cost_ok", "rule_unit_ok", "quality_issue")


def cost_p99_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    threshold, n = cost_threshold(valid_with(spark, sf_dir))
    return spark.createDataFrame([(float(threshold), int(n))], "threshold double, valid_events bigint")


def cost_p99_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    threshold, n = anomaly.approx_quantile(valid_with(spark, sf_dir), "cost_usd_increment", 0.99)
    return spark.createDataFrame([(float(threshold), int(n))], "threshold double, valid_events bigint")


def flag_cost_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    valid = valid_with(spark, sf_dir)
    threshold, _ = cost_threshold(valid)
    return anomaly.flag_cost_anomaly(valid, threshold).select("event_id", "cost_usd_increment", "cost_anomaly_flag")


def _master(spark: SparkSession, sf_dir: str, name: str, key: str, cols: list[str]) -> DataFrame:
    """A master's attributes written once with one row per key, so that joins with events read it directly."""
    return stored(enrich.reduce_to_key(table(spark, sf_dir, name), key, cols), f"bronze/{name}")


def enrich_with_org(spark: SparkSession, sf_dir: str) -> DataFrame:
    orgs = _master(spark, sf_dir, "orgs", "org_id", ["region", "plan"])
    return enrich.enrich_with_org(valid_with(spark, sf_dir, "org_id"), orgs, one_per_key=True).select(
        "event_id", "org_id", "region", "plan")


def enrich_user_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = valid_with(spark, sf_dir, "user_id", "resource_id")
    users = _master(spark, sf_dir, "org_users", "user_id", ["role", "is_active"])
    resources = _master(spark, sf_dir, "cloud_resources", "resource_id", ["resource_type"])
    out = enrich.enrich_user_resource(rows, users, resources, one_per_key=True)
    return out.select("event_id", "user_id", "resource_id", "role", "is_active", "resource_type")


def silver(spark: SparkSession, sf_dir: str, threshold: float | None = None):
    """Silver over Bronze events that are written once, as the threshold and each output read them."""
    bronze = stored(bronze_events(spark, sf_dir), "bronze/usage_events")
    return build_silver(bronze, _master(spark, sf_dir, "orgs", "org_id", ["region", "plan"]), threshold, one_row_per_org=True)


def build_silver_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver events, daily features and quarantine written under a new lake root."""
    root = new_run_dir(spark, "lake")
    paths = jobs.LakePaths(root)
    s = silver(spark, sf_dir)
    write_zone(s.events, paths.silver_events, "usage_date")
    events = read_zone(spark, paths.silver_events)
    write_zone(marts.daily_features(events), paths.daily_features, "usage_date")
    write_zone(s.quarantine, paths.quality, "ingest_date")
    from ..operators.silver import SILVER_COLUMNS

    return events.select(*SILVER_COLUMNS)


def daily_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver(spark, sf_dir).features.select(
        "org_id", "service", "usage_date", "daily_cost_usd", "requests", "genai_tokens", "carbon_kg", "cpu_hours",
        "storage_gb_hours", "has_cost_anomaly")


# --- Gold ----------------------------------------------------------------------------------------

def gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Gold mart computed in one plan (no zone written)."""
    return marts.org_daily_usage_by_service(silver(spark, sf_dir).features)


def gold_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold's measures without the anomaly flag: the same sums, with no cost-threshold passes."""
    return marts.daily_measures(valid_with(spark, sf_dir, "org_id", "service", "requests", "genai_tokens", "carbon_kg"))


def org_daily_usage_by_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Gold mart, written partitioned by ``usage_date`` under a new lake root and read back."""
    return stored(gold(spark, sf_dir), "gold/org_daily_usage_by_service", "usage_date")


def _store_mart(mart: DataFrame, name: str) -> DataFrame:
    """A business mart written to Gold under a new lake root; lookups read it from there."""
    return jobs.store_mart(mart, f"{new_run_dir(mart.sparkSession, 'lake')}/gold/{name}", jobs.BUSINESS_MARTS[name][0])


def revenue_by_org_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _store_mart(marts.revenue_by_org_month(table(spark, sf_dir, "billing_monthly")), "revenue_by_org_month")


def tickets_by_org_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _store_mart(marts.tickets_by_org_date(table(spark, sf_dir, "support_tickets")), "tickets_by_org_date")


def genai_tokens_by_org_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _store_mart(marts.genai_tokens_by_org_date(valid_with(spark, sf_dir, "org_id", "genai_tokens")), "genai_tokens_by_org_date")


def org_nps_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.org_nps_monthly(table(spark, sf_dir, "nps_surveys"))


def org_month_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.org_month_overview(gold_measures(spark, sf_dir), marts.revenue_by_org_month(table(spark, sf_dir, "billing_monthly")),
                                    table(spark, sf_dir, "orgs"))


def usage_by_region_plan_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly usage per organisation region and plan, for capacity and pricing reviews."""
    return marts.usage_by_region_plan_month(gold_measures(spark, sf_dir), table(spark, sf_dir, "orgs"))


def carbon_by_org_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly carbon footprint per organisation and service, with each service's share."""
    return marts.carbon_by_org_month(gold_measures(spark, sf_dir))


def org_cost_month_over_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly usage cost per organisation against the previous calendar month."""
    return marts.org_cost_month_over_month(gold_measures(spark, sf_dir))


def ticket_backlog_by_day(spark: SparkSession, sf_dir: str, start: dt.date = dt.date(2026, 3, 1),
                          end: dt.date = AS_OF) -> DataFrame:
    """Tickets opened, closed and still open per organisation and day, for staffing the support desk."""
    backlog = support.ticket_backlog_by_day(table(spark, sf_dir, "support_tickets"), table(spark, sf_dir, "ticket_closings"),
                                            start, end)
    return stored(backlog, "gold/ticket_backlog_by_day", "backlog_date")


def ticket_resolution_by_org_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long tickets took to close per organisation, month and severity, for service-level reviews."""
    hours = support.ticket_resolution_by_org_month(table(spark, sf_dir, "support_tickets"), table(spark, sf_dir, "ticket_closings"))
    return stored(hours, "gold/ticket_resolution_by_org_month", "month")


def user_adoption_by_org_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which share of each organisation's registered users is active each month, and how many use generative AI."""
    events = valid_with(spark, sf_dir, "org_id", "user_id", "genai_tokens")
    return stored(support.user_adoption_by_org_month(events, table(spark, sf_dir, "org_users")),
                  "gold/user_adoption_by_org_month", "month")


def org_month_360(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.org_month_360(
        marts.usage_meets_billing(gold_measures(spark, sf_dir), marts.revenue_by_org_month(table(spark, sf_dir, "billing_monthly"))),
        marts.tickets_by_org_date(table(spark, sf_dir, "support_tickets")), org_nps_monthly(spark, sf_dir),
        table(spark, sf_dir, "marketing_touches"), table(spark, sf_dir, "orgs"),
    ).select("org_id", "month", "usage_cost_usd", "billed_usd", "tickets", "critical_tickets", "responses", "nps",
             "touches", "region", "plan")


def anomaly_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomaly.anomaly_zscore(gold_measures(spark, sf_dir))


def anomaly_mad(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomaly.anomaly_mad(gold_measures(spark, sf_dir))


def anomaly_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomaly.anomaly_percentile(gold_measures(spark, sf_dir)).select(
        "org_id", "service", "usage_date", "daily_cost_usd", "threshold", "score", "is_anomaly")


def cost_anomaly_mart(spark: SparkSession, sf_dir: str, method: str = "zscore") -> DataFrame:
    return _store_mart(anomaly.cost_anomaly_mart(gold_measures(spark, sf_dir), method), "cost_anomaly_mart")


# --- serving -------------------------------------------------------------------------------------

def serving_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.serving_projection(gold(spark, sf_dir))


def publish_serving(spark: SparkSession, sf_dir: str) -> DataFrame:
    published = jobs.publish_serving(spark, gold(spark, sf_dir), new_run_dir(spark, "serving"), AS_OF)
    return published.usage


def publish_business_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue, cost anomalies, tickets and token use as their serving tables hold them, in one list."""
    valid = stored(valid_events(spark, sf_dir), "silver/valid_events")
    published = jobs.publish_business_marts({
        "revenue_by_org_month": marts.revenue_by_org_month(table(spark, sf_dir, "billing_monthly")),
        "cost_anomaly_mart": anomaly.cost_anomaly_mart(marts.daily_measures(valid)),
        "tickets_by_org_date": marts.tickets_by_org_date(table(spark, sf_dir, "support_tickets")),
        "genai_tokens_by_org_date": marts.genai_tokens_by_org_date(valid),
    }, new_run_dir(spark, "lake"))
    figures = {"billed_usd": "double", "daily_cost_usd": "double", "tickets": "bigint", "genai_tokens": "double"}
    rows = None
    for name, mart in published.items():
        period, served = jobs.BUSINESS_MARTS[name][0], mart.serving
        item = next((F.col(c) for c in ("service", "severity") if c in served.columns), F.lit(None))
        part = served.select(F.lit(name).alias("table_name"), "org_id", F.col(period).cast("string").alias("period"),
                             item.cast("string").alias("item"),
                             *[(F.col(c) if c in served.columns else F.lit(None)).cast(t).alias(c) for c, t in figures.items()])
        rows = part if rows is None else rows.unionByName(part)
    return rows


def usage_in_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    usage = gold_measures(spark, sf_dir).withColumnRenamed("daily_cost_usd", "cost_usd")
    return serving.usage_in_range(usage, HOT_ORG, "compute", dt.date(2026, 4, 1), dt.date(2026, 4, 30))


def service_cost_snapshot_14d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each organisation's cost per service over 14 days, as the serving table of top services holds it."""
    snapshot = VersionedTable(spark, f"{new_run_dir(spark, 'serving')}/org_top_services_14d", ["org_id", "as_of_date", "service"])
    snapshot.upsert(marts.service_cost_snapshot(gold_measures(spark, sf_dir), AS_OF, 14))
    return snapshot.read()


def service_cost_snapshot_all_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.service_cost_snapshot(gold_measures(spark, sf_dir), AS_OF, None)


def top_services_14d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.top_services(service_cost_snapshot_14d(spark, sf_dir), 5)


def revenue_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return serving.revenue_lookup(revenue_by_org_month(spark, sf_dir), HOT_ORG, "2026-01", "2026-05")


def anomaly_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return serving.anomaly_lookup(cost_anomaly_mart(spark, sf_dir), HOT_ORG, "compute", dt.date(2026, 3, 1),
                                  dt.date(2026, 5, 31))


def tickets_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return serving.tickets_lookup(tickets_by_org_date(spark, sf_dir), HOT_ORG, dt.date(2026, 3, 1),
                                  dt.date(2026, 5, 31))


def genai_tokens_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return serving.genai_tokens_lookup(genai_tokens_by_org_date(spark, sf_dir), HOT_ORG, dt.date(2026, 3, 1),
                                       dt.date(2026, 5, 31))


def _gold_of(spark: SparkSession, events: DataFrame, orgs: DataFrame, threshold: float | None = None) -> DataFrame:
    s = build_silver(sort_deliveries(events).bronze, orgs, threshold)
    return marts.org_daily_usage_by_service(s.features)


def _old_and_new(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    events, orgs = table(spark, sf_dir, "usage_events"), table(spark, sf_dir, "orgs")
    keyed = F.col("org_id").isNotNull() & F.col("service").isNotNull()
    old = _gold_of(spark, events.filter(F.col("ingest_ts") < F.lit(INCREMENT_CUT)), orgs).filter(keyed)
    new = _gold_of(spark, events, orgs).filter(keyed)
    return old, new


def upsert_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the mart as of the cut, then upsert the full rebuild into it as a new version."""
    old, new = _old_and_new(spark, sf_dir)
    t = VersionedTable(spark, new_run_dir(spark, "serving"), ["org_id", "service", "usage_date"])
    t.publish(old)
    t.upsert(new)
    return t.read().select(*GOLD_COLUMNS)


def insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    old, new = _old_and_new(spark, sf_dir)
    t = VersionedTable(spark, new_run_dir(spark, "serving"), ["org_id", "service", "usage_date"])
    t.publish(old)
    t.insert_if_absent(new)
    return t.read().select(*GOLD_COLUMNS)


def _lake_of(spark: SparkSession, events: DataFrame, orgs: DataFrame) -> tuple[str, float]:
    """The root of a new lake built from ``events`` as one batch, and its anomaly threshold."""
    from ..sources.batches import write_batch

    root = new_run_dir(spark, "lake")
    paths, sorted_ = jobs.LakePaths(root), sort_deliveries(events)
    kept = sorted_.kept.persist(StorageLevel.DISK_ONLY)  # repeats are dropped once for both zones
    try:
        write_batch(kept.filter(~F.col("is_late_data")), paths.bronze_events, 0)
        write_batch(kept.filter(F.col("is_late_data")), paths.late, 0)
    finally:
        kept.unpersist()
    write_batch(sorted_.rejects, paths.rejects, 0)
    threshold = jobs.run_silver(spark, root, orgs).threshold
    jobs.run_gold(spark, root)
    return root, threshold


def refresh_mart_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the lake from deliveries before the cut, then fold in the rest as one increment."""
    events, orgs = table(spark, sf_dir, "usage_events"), table(spark, sf_dir, "orgs")
    root, threshold = _lake_of(spark, events.filter(F.col("ingest_ts") < F.lit(INCREMENT_CUT)), orgs)
    return jobs.refresh_mart_incremental(spark, events.filter(F.col("ingest_ts") >= F.lit(INCREMENT_CUT)), root, threshold, orgs)


def recover_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Gold mart with late events counted on their days, so that late usage isn't missing from cost reports."""
    orgs = table(spark, sf_dir, "orgs")
    root, threshold = _lake_of(spark, table(spark, sf_dir, "usage_events"), orgs)
    return jobs.recover_late_events(spark, root, threshold, orgs)


def reprocess_days(spark: SparkSession, sf_dir: str, first: dt.date = dt.date(2026, 4, 1), last: dt.date = dt.date(2026, 4, 30),
                   min_cost: float = 0.0) -> DataFrame:
    """The Gold mart after April was derived again under a rule that no event may cost less than nothing."""
    events, orgs = table(spark, sf_dir, "usage_events"), table(spark, sf_dir, "orgs")
    root, threshold = _lake_of(spark, events, orgs)
    return jobs.reprocess_days(spark, events, root, orgs, threshold, first, last, min_cost)


def revenue_by_marketing_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which marketing channels bring in each month's revenue, by the last one that reached the paying organisation."""
    return marts.revenue_by_marketing_channel(table(spark, sf_dir, "billing_monthly"), table(spark, sf_dir, "marketing_touches"))


def idle_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resources without valid usage in the 14 days up to the end of May 2026, for their owners to shut down."""
    events = valid_with(spark, sf_dir, "resource_id")
    return inventory.idle_resources(table(spark, sf_dir, "cloud_resources"), events, dt.date(2026, 5, 31))


def publish_events_in_buckets(spark: SparkSession, sf_dir: str, max_rows: int = 1000) -> DataFrame:
    """Store valid events for lookup by organisation in buckets of bounded size, and report each organisation as read back from them."""
    events = stored(valid_events(spark, sf_dir), "silver/valid_events")
    table_ = BucketedTable(spark, f"{new_run_dir(spark, 'serving')}/events_by_org", events.schema, max_rows=max_rows)
    for batch in range(2):  # the second time adds nothing
        table_.publish(events, batch)
    of_bucket = table_.read().groupBy("org_id", "bucket").agg(F.count(F.lit(1)).alias("n"), exact_sum("cost_usd_increment").alias("cost"))
    return of_bucket.groupBy("org_id").agg(
        F.sum("n").alias("events"), exact_sum("cost").alias("cost_usd"), F.count(F.lit(1)).cast("int").alias("buckets"), F.max("n").alias("largest_bucket"))


def cost_threshold_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The approximate 99th percentile of cost as of each day, from stored summaries of the days."""
    return jobs.add_cost_summaries(spark, new_run_dir(spark, "lake"), valid_with(spark, sf_dir), 0)


# --- audits --------------------------------------------------------------------------------------

def hot_key_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.hot_key_buckets(valid_with(spark, sf_dir, "org_id"))


def key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.key_collisions(table(spark, sf_dir, "usage_events"))


def lateness_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.lateness_audit(table(spark, sf_dir, "usage_events"))


def watermark_drops_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many deliveries a one-hour watermark would cost a stream in each micro-batch, to weigh its delay."""
    return audit.watermark_drops(table(spark, sf_dir, "usage_events"))


def quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    masters = {n: table(spark, sf_dir, n) for n in ("orgs", "org_users", "billing_monthly", "nps_surveys")}
    return audit.quality_summary(checked_events(bronze_events(spark, sf_dir)), masters)


def top_cost_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.top_cost_rows(gold(spark, sf_dir))


def quarantine_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.quarantine_sample(silver_ops.quality_quarantine(bronze_events(spark, sf_dir)))
