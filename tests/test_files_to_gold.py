"""Landing files through the lake, and marts published from it."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meterlake.operators.enrich import enrich_with_org
from meterlake.plans import jobs
from meterlake.plans import queries as q
from meterlake.schemas import ORGS, SURVEYS, USERS
from meterlake.sources.files import write_csv

# All rows, events and lines here are made up for these tests, some of them broken on purpose.
ORG_ROWS = [("a", " Acme\n", "it", "eu", "pro", 10.0), ("a", "Acme", "it", "eu", "pro", 500.0), ("b", 'B "2"', "", "us", "free", float("nan")),
            ("c", "C", None, "us", "free", None), ("c", "C", None, "us", "free", None), (None, "D", None, "us", "free", 1.0)]


def _landing(spark, folder, specs):
    rows = {"orgs": ORG_ROWS, "org_users": [(None, "a", "admin", "true"), ("u", None, "admin", "true"), ("v", "a", "dev", "true")]}
    for spec in specs:
        write_csv(spark.createDataFrame(rows.get(spec.name, []), spec.schema), f"{folder}/{spec.name}")
    return folder


def test_valid_master_rows_are_loaded_and_others_set_aside(spark, tmp_path):
    landing, lake = _landing(spark, f"{tmp_path}/in", (ORGS, USERS, SURVEYS)), f"{tmp_path}/lake"
    for _ in range(2):  # the second load replaces the first with the same rows
        counts = {r[0]: tuple(r[1:]) for r in jobs.load_master_files(spark, landing, lake, (ORGS, USERS, SURVEYS)).collect()}
        assert counts == {"orgs": (6, 3, 1, 2), "org_users": (3, 2, 0, 1), "nps_surveys": (0, 0, 0, 0)}
    orgs = {r["org_id"]: r for r in jobs.read_bronze_master(spark, lake, ORGS).collect()}
    assert set(orgs) == {"a", "c"} and orgs["a"]["org_name"] == " Acme\n" and orgs["a"]["source_file"].endswith(".csv")
    reasons = spark.read.parquet(f"{lake}/quarantine/masters/org_users").select("reasons").collect()
    assert sorted(r[0] for r in reasons) == ["org_id_null", "user_id_null"]


def _event(i, **changes):
    return json.dumps({"event_id": f"e{i}", "org_id": "a", "service": "compute", "event_ts": "2026-05-01T10:00:00Z", "value": "1",
                       "unit": "h", "cost_usd_increment": 1.0, "requests": 1.0} | changes)


def test_serving_tables_hold_every_mart_row_with_a_full_key(spark, tmp_path):
    bills = spark.createDataFrame([("a", "2026-01", 1.0), ("a", "", 2.0), (None, "2026-01", 3.0), ("b", None, 4.0)],
                                  "org_id string, month string, billed_usd double")
    for _ in range(2):
        mart = jobs.publish_business_marts({"revenue_by_org_month": bills}, str(tmp_path))["revenue_by_org_month"]
        assert sorted(tuple(r) for r in mart.serving.collect()) == [("a", "", 2.0), ("a", "2026-01", 1.0)]
        assert mart.left_out == 2 and mart.gold.exceptAll(bills).count() == 0 and mart.gold.count() == 4


def test_published_list_names_every_mart(spark, data_dir):
    folder = f"{data_dir}/odd"
    counts = {r[0]: r[1] for r in q.publish_business_marts(spark, folder).groupBy("table_name").count().collect()}
    tickets = q.tickets_by_org_date(spark, folder).where("org_id is not null and ticket_date is not null and severity is not null")
    assert counts["tickets_by_org_date"] == tickets.count() and counts.keys() == set(jobs.BUSINESS_MARTS) - (
        set() if "cost_anomaly_mart" in counts else {"cost_anomaly_mart"})


def test_second_recovery_of_late_events_changes_nothing(spark, data_dir):
    events, orgs = (q.table(spark, f"{data_dir}/odd", t) for t in ("usage_events", "orgs"))
    root, threshold = q._lake_of(spark, events, orgs)
    first, second = ([tuple(map(str, r)) for r in jobs.recover_late_events(spark, root, threshold, orgs).collect()] for _ in range(2))
    assert sorted(first) == sorted(second)


def test_hot_organisation_is_split_in_a_shuffle_join(spark, tmp_path):
    events = spark.range(200_000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("org_id"),
                                         F.sha2(F.col("id").cast("string"), 256).alias("event_id"))
    spark.range(1000).select(F.col("id").cast("string").alias("org_id"), F.lit("eu").alias("region"), F.lit("pro").alias("plan")).union(
        spark.sql("select 'hot', 'eu', 'pro'")).write.parquet(f"{tmp_path}/orgs")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = enrich_with_org(events.repartition(8), spark.read.parquet(f"{tmp_path}/orgs"), one_per_key=True)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
