"""Refreshes, sums and readers keep every row, digit and character."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.functions.columns import exact_sum, parse_decimal_comma
from meterlake.plans import jobs
from meterlake.plans import queries as q
from meterlake.sources.files import detect_schema_drift, parse_event_lines, read_csv_typed, write_csv


@pytest.mark.parametrize("values, total", [
    ([2e-11] * 1000, 2e-8), ([1e30, 1.0], 1e30), ([0.1] * 10, 1.0), ([None, None], None), ([1.5, None], 1.5), ([1e16, 0.25, -1e16], 0.25)])
def test_exact_sum_keeps_small_and_large_values(spark, values, total):
    got = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0]
    assert got == (total if total is None else pytest.approx(total, rel=1e-12))


def test_exact_sum_adds_short_and_long_values_alike(spark):
    values = [0.12345678, -0.1, 0.123456789012, 9999999.99999999, -12345678.25, 3e-12, -2.5, 0.0]
    got = spark.createDataFrame([(v,) for v in values * 3], "x double").agg(exact_sum("x")).first()[0]
    assert got == pytest.approx(float(3 * sum(Decimal(repr(v)) for v in values)), rel=1e-15)


def test_measures_may_stand_between_white_space(spark):
    texts = {" 1,5\n": 1.5, "\t-3 ": -3.0, "1 2": None, "1e3": None, " ": None, "5.": 5.0, "1d": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal_comma("t").alias("x")).collect()
    assert {r["t"]: r["x"] for r in rows} == texts


def test_exact_sum_follows_ieee_rules(spark):
    nan, inf = spark.createDataFrame([(1.0, 1.0), (float("nan"), float("inf"))], "a double, b double").agg(exact_sum("a"), exact_sum("b")).first()
    assert nan != nan and inf == float("inf")


@pytest.fixture(scope="module")
def monthly_files(spark, data_dir, tmp_path_factory):
    """The usage feed as if each month had landed in one growing file, so that a file spans the refresh cut."""
    folder = str(tmp_path_factory.mktemp("tables"))
    events = spark.read.parquet(f"{data_dir}/sf0.001/usage_events.parquet")
    events.withColumn("landing_file", F.date_format("ingest_ts", "yyyy-MM")).write.parquet(f"{folder}/usage_events.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/orgs.parquet").write.parquet(f"{folder}/orgs.parquet")
    return folder


def _measures(gold):
    return {(r["org_id"], r["service"], r["usage_date"]): r["daily_cost_usd"] for r in gold.collect()}


def test_refresh_takes_new_rows_of_known_files(spark, monthly_files):
    full, fresh = (_measures(f(spark, monthly_files)) for f in (q.org_daily_usage_by_service, q.refresh_mart_incremental))
    assert fresh.keys() == full.keys()
    assert all(fresh[k] == pytest.approx(full[k], nan_ok=True) for k in full)


def test_next_refresh_completes_one_that_stopped(spark, monthly_files, monkeypatch):
    real, failed = jobs.overwrite_partitions, []

    def stop_once(df, path, by):
        if path.endswith("usage_enriched") and not failed and "refreshes" in jobs.child_dirs(spark, path.split("/silver/")[0]):
            failed.append((path.split("/silver/")[0]))
            raise RuntimeError("stopped")
        return real(df, path, by)

    monkeypatch.setattr(jobs, "overwrite_partitions", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        q.refresh_mart_incremental(spark, monthly_files)
    increment = spark.read.parquet(f"{monthly_files}/usage_events.parquet").where(F.col("ingest_ts") >= F.lit(q.INCREMENT_CUT))
    gold = jobs.refresh_mart_incremental(spark, increment, failed[0], 1e9, spark.read.parquet(f"{monthly_files}/orgs.parquet"))
    assert _measures(gold).keys() == _measures(q.org_daily_usage_by_service(spark, monthly_files)).keys()


def test_csv_keeps_outer_spaces_and_rejects_another_header(spark, tmp_path):
    rows = spark.createDataFrame([(" Acme  ", 'a "b", c\nd'), ("x", None)], "name string, note string")
    write_csv(rows, str(tmp_path / "a"))
    assert sorted(map(tuple, read_csv_typed(spark, str(tmp_path / "a"), rows.schema).collect())) == sorted(map(tuple, rows.collect()))
    write_csv(rows.select("note", "name"), str(tmp_path / "b"))
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_typed(spark, str(tmp_path / "b"), rows.schema).collect()


def test_only_whole_objects_are_parsed(spark):
    # Lines made up for this test, some broken on purpose.
    lines = ['{"event_id":"a"} trailing', '{"event_id":"b"}{"event_id":"c"}', '{"event_id":"d"},{"x":1}', " \t ", "",
             '{"event_id":"e","cost_usd":1.5,"cost_usd_increment":null}', '{"event_id":"f","cost_usd":2.5}']
    feed = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in parse_event_lines(feed, renames={"cost_usd": "cost_usd_increment"}).collect()}
    assert {i for i, r in got.items() if r["corrupt_record"]} == {0, 1, 2} and set(got) == {0, 1, 2, 5, 6}
    assert got[5]["cost_usd_increment"] is None and got[6]["cost_usd_increment"] == 2.5
    assert {r["field"]: r["lines"] for r in detect_schema_drift(feed).collect()} == {"cost_usd": 2}
