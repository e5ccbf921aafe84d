"""Operators without a DuckDB statement, each checked against a brute-force answer computed in
plain Python over small rows the test builds, odd rows included (NULL keys, NaN, repeated keys, a
hot value holding a third of the rows)."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.operators.anomaly import approx_quantile, exact_quantile, rank_of_quantile
from meterlake.operators.audit import assign_bucket, hot_key_buckets, key_collisions
from meterlake.operators.dedup import dedup_by_key, drop_seen, first_delivery
from meterlake.sources.files import compact_zone, detect_schema_drift, parse_event_lines, read_zone, write_zone
from meterlake.sources.versioned import VersionedTable, insert_absent_rows, upsert_rows


def _brute_quantile(values: list[float], q: float) -> float:
    finite = sorted(v for v in values if not math.isnan(v))
    nans = len(values) - len(finite)
    k = rank_of_quantile(q, len(values))
    return finite[k - 1] if k <= len(finite) else (float("nan") if nans else None)


def test_exact_quantile_matches_sorting(spark):
    rng = random.Random(7)
    values = [rng.uniform(0, 100) for _ in range(4000)]
    values += [5.0] * 2000                      # one hot value: a third of the rows
    values += [float("nan")] * 3 + [-0.0, 0.0, 1e300]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "c double")
    for q in (0.01, 0.5, 0.99, 0.999, 1.0):
        got, n = exact_quantile(df, "c", q, buckets=16, max_exact=50)
        want = _brute_quantile(values, q)
        assert n == len(values)
        assert (math.isnan(got) and math.isnan(want)) or got == want, (q, got, want)


def test_exact_quantile_with_many_nans(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 300)) for _ in range(1000)] + [float("nan")] * 600
    df = spark.createDataFrame([(v,) for v in values], "c double")
    for q in (0.3, 0.5, 0.6, 0.99):
        got, _ = exact_quantile(df, "c", q, buckets=8, max_exact=20)
        want = _brute_quantile(values, q)
        assert (math.isnan(got) and math.isnan(want)) or got == want, (q, got, want)


def test_exact_quantile_empty_and_all_nan(spark):
    empty = spark.createDataFrame([(None,)], "c double")
    assert exact_quantile(empty, "c", 0.99) == (0.0, 0)
    nans = spark.createDataFrame([(float("nan"),)] * 5, "c double")
    got, n = exact_quantile(nans, "c", 0.5)
    assert math.isnan(got) and n == 5


def test_approx_quantile_within_rank_error(spark):
    rng = random.Random(3)
    values = sorted(rng.uniform(0, 1) for _ in range(20000))
    df = spark.createDataFrame([(v,) for v in values], "c double")
    accuracy = 1000
    got, n = approx_quantile(df, "c", 0.99, accuracy)
    k = rank_of_quantile(0.99, n)
    lo, hi = values[max(0, k - 1 - n // accuracy)], values[min(n - 1, k - 1 + n // accuracy)]
    assert lo <= got <= hi


def test_first_delivery_keeps_earliest_and_every_row_without_id(spark):
    t = dt.datetime(2026, 4, 1, 12)
    rows = [
        ("e1", t + dt.timedelta(minutes=5), "f2", 1.0),
        ("e1", t, "f1", 2.0),
        ("e1", t, "f0", 3.0),                     # same time, smaller file wins
        ("e2", t, "f1", 4.0),
        (None, t, "f1", 5.0),
        (None, t, "f1", 5.0),                     # identical rows without id both stay
    ]
    df = spark.createDataFrame(rows, "event_id string, ingest_ts timestamp, landing_file string, cost double")
    got = sorted((r["event_id"] or "", r["cost"]) for r in first_delivery(df).collect())
    assert got == [("", 5.0), ("", 5.0), ("e1", 3.0), ("e2", 4.0)]


def test_dedup_by_key_sets_null_keys_aside(spark):
    df = spark.createDataFrame([("o1", "b"), ("o1", "a"), (None, "x"), ("o2", None)], "org_id string, region string")
    keyed, nulls = dedup_by_key(df, ["org_id"])
    assert sorted(tuple(r) for r in keyed.collect()) == [("o1", "a"), ("o2", None)]
    assert [tuple(r) for r in nulls.collect()] == [(None, "x")]


def test_key_collisions_tell_redeliveries_from_conflicts(spark):
    t = dt.datetime(2026, 4, 1)
    rows = [("a", 1.0, t), ("a", 1.0, t + dt.timedelta(hours=1)),
            ("b", 1.0, t), ("b", 2.0, t),
            ("c", float("nan"), t), ("c", float("nan"), t),
            ("d", 1.0, t), (None, 1.0, t), (None, 1.0, t)]
    df = spark.createDataFrame(rows, "event_id string, cost double, ingest_ts timestamp")
    got = {r["event_id"]: (r["deliveries"], r["payloads"], r["kind"])
           for r in key_collisions(df, payload=["cost"]).collect()}
    assert got == {"a": (2, 1, "redelivery"), "b": (2, 2, "conflict"), "c": (2, 1, "redelivery")}


def test_hot_key_buckets_bound_each_bucket(spark):
    rows = [("hot", f"e{i}") for i in range(2500)] + [("cold", f"c{i}") for i in range(10)] + [(None, "n")]
    df = spark.createDataFrame(rows, "org_id string, event_id string")
    buckets = hot_key_buckets(df, max_rows=1000)
    got = {r["org_id"]: (r["events"], r["buckets"], r["hot"]) for r in buckets.collect()}
    assert got == {"hot": (2500, 3, True), "cold": (10, 1, False)}
    spread = assign_bucket(df.filter(F.col("org_id") == "hot"), buckets)
    sizes = [r["count"] for r in spread.groupBy("bucket").count().collect()]
    assert sorted(r["bucket"] for r in spread.select("bucket").distinct().collect()) == [0, 1, 2]
    assert sum(sizes) == 2500


def test_upsert_and_insert_if_absent_by_key(spark):
    schema = "k1 string, k2 string, v int"
    old = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), (None, "x", 3)], schema)
    new = spark.createDataFrame([("a", "x", 10), ("c", "x", 30), (None, "x", 40)], schema)
    up = sorted((r["k1"] or "", r["v"]) for r in upsert_rows(old, new, ["k1", "k2"]).collect())
    assert up == [("", 40), ("a", 10), ("b", 2), ("c", 30)]
    ins = sorted((r["k1"] or "", r["v"]) for r in insert_absent_rows(old, new, ["k1", "k2"]).collect())
    assert ins == [("", 3), ("a", 1), ("b", 2), ("c", 30)]


def test_versioned_table_keeps_old_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "serving"), ["k"])
    v0 = table.publish(spark.createDataFrame([("a", 1)], "k string, v int"))
    v1 = table.upsert(spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int"))
    assert (v0, v1) == (0, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 2), ("b", 3)]
    assert [tuple(r) for r in table.read(0).collect()] == [("a", 1)]


def test_parse_event_lines_keeps_corrupt_lines(spark):
    # Made-up event lines for the test, one of them deliberately cut short.
    lines = [
        ("f", 1, '{"event_id": "e1", "event_ts": "2026-04-01T10:00:00Z", "cost_usd_increment": 1.5}'),
        ("f", 2, '{"event_id": "e2", "cost_usd_increment": "oops"}'),
        ("f", 3, '{"event_id": "e3", '),
        ("f", 4, "   "),
        ("f", 5, '{"event_id": "e4", "cost_usd": 2.0}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in parse_event_lines(df, renames={"cost_usd": "cost_usd_increment"}).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[1]["event_ts"] == dt.datetime(2026, 4, 1, 10) and got[1]["cost_usd_increment"] == 1.5
    assert got[2]["event_id"] == "e2" and got[2]["cost_usd_increment"] is None and got[2]["corrupt_record"] is None
    assert got[3]["event_id"] is None and got[3]["corrupt_record"] == '{"event_id": "e3", '
    assert got[5]["cost_usd_increment"] == 2.0


def test_detect_schema_drift_counts_unknown_keys(spark):
    # Made-up event lines for the test.
    lines = [("f1", '{"event_id": "a", "region_hint": 1}'), ("f0", '{"event_id": "b", "region_hint": 2, "x": 1}'),
             ("f2", '{"event_id": "c"}'), ("f3", "not json")]
    df = spark.createDataFrame(lines, "file_name string, line string")
    got = {r["field"]: (r["lines"], r["first_file"]) for r in detect_schema_drift(df).collect()}
    assert got == {"region_hint": (2, "f0"), "x": (1, "f0")}


def test_compact_zone_round_trip(spark, tmp_path):
    rows = [(f"e{i}", i * 0.5, dt.date(2026, 4, 1 + i % 3)) for i in range(600)] + [(None, None, dt.date(2026, 4, 1))]
    df = spark.createDataFrame(rows, "event_id string, cost double, ingest_date date")
    src, dst = str(tmp_path / "small"), str(tmp_path / "compacted")
    write_zone(df.repartition(30), src, max_records_per_file=20)
    out = compact_zone(spark, src, dst, "ingest_date", max_records_per_file=1000)
    before = read_zone(spark, src).select("event_id", "cost", "ingest_date")
    after = out.select("event_id", "cost", "ingest_date")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert len(read_zone(spark, dst).inputFiles()) < len(read_zone(spark, src).inputFiles())


def test_parse_keeps_declared_types(spark):
    df = spark.createDataFrame([("f", 1, '{"event_id": "e", "requests": 3}')], "file_name string, line_no int, line string")
    parsed = parse_event_lines(df)
    assert isinstance(parsed.schema["event_ts"].dataType, T.TimestampType)
    assert parsed.first()["requests"] == 3.0


def test_drop_seen_keeps_new_ids_and_rows_without_id(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 4)], "event_id string, v int")
    seen = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "event_id string")
    got = sorted(r["v"] for r in drop_seen(rows, seen).collect())
    assert got == [2, 3, 4]
