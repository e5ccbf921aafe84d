"""Stores and streams that are kept current without reading their history again. All events are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from meterlake.operators.anomaly import exact_quantile, rank_of_quantile
from meterlake.plans import jobs
from meterlake.sources.bucketed import BucketedTable
from meterlake.sources.versioned import PartedTable, child_dirs
from meterlake.streaming.live import dedup_within_watermark
from meterlake.streaming.progress import ProgressLog, read_progress

DAY = dt.date(2026, 4, 1)


def _scan(df, metric: str) -> int:
    """A figure of the file scan behind ``df``, once it has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply(metric).value()


def test_large_keys_lie_in_several_buckets(spark, tmp_path):
    rows = [(f"e{i}", org) for i, org in enumerate(["hot"] * 95 + ["small"] * 10 + [""] * 3 + ["7"] * 2 + [None])]
    events = lambda some: spark.createDataFrame(some, "event_id string, org_id string")
    table = BucketedTable(spark, str(tmp_path / "table"), events([]).schema, max_rows=10, cell_rows=7)

    def held() -> dict:
        sizes = table.read().groupBy("org_id", "bucket").count().collect()
        return {org: sorted((r["count"] for r in sizes if r["org_id"] == org), reverse=True) for org in {r["org_id"] for r in sizes}}

    assert table.lookup("hot").count() == 0
    for batch in (0, 1, 1):
        table.publish(events(rows[:50] if batch == 0 else rows), batch)
    assert held() == {"hot": [10] * 9 + [5], "small": [10], "": [3], "7": [2]}
    for org in ("hot", "small", "", "7"):
        assert sorted(r["event_id"] for r in table.lookup(org).collect()) == sorted(i for i, o in rows if o == org)
    assert table.lookup("none").count() == 0
    assert sorted(child_dirs(spark, table.root)) == ["batch_id=0", "batch_id=1"]  # a batch moves there whole, however many buckets it has
    assert _scan(table.lookup("small"), "numFiles") < _scan(table.read(), "numFiles") / 5


def test_lookups_skip_other_keys(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = spark.range(300_000).select(F.format_string("org%05d", F.col("id") % 3000).alias("org_id"), F.lit(DAY).alias("day"), F.rand(1).alias("cost"),
                                       F.col("id").alias("n"))
    table = PartedTable(spark, str(tmp_path / "table"), ["org_id", "day", "n"], "day")
    conf.setInt("parquet.block.size", 200_000)  # many row groups in a small file
    try:
        table.publish(rows)
    finally:
        conf.unset("parquet.block.size")
    one = table.read().filter("org_id = 'org01234'")
    assert one.count() == 100 and _scan(one, "numOutputRows") < 60_000


def test_thresholds_follow_from_stored_summaries(spark, tmp_path):
    rng = random.Random(5)
    costs = {day: [round(rng.lognormvariate(0, 2), 2) for _ in range(700)] for day in range(6)}
    costs[2] += [math.nan] * 40 + [math.inf] * 5
    costs[5] = [math.nan]
    frame = lambda days: spark.createDataFrame([(DAY + dt.timedelta(days=d), c) for d in days for c in costs[d]], "usage_date date, cost_usd_increment double")
    for batch, days in enumerate([(0, 1, 4), (3,), (2, 5)]):  # the third day comes late
        jobs.add_cost_summaries(spark, str(tmp_path), frame(days), batch)
    got = {(r["usage_date"] - DAY).days: r for r in jobs.add_cost_summaries(spark, str(tmp_path), frame((2, 5)), 2).collect()}
    assert sorted(got) == sorted(costs)
    for day, row in got.items():
        known = sorted((c for d in range(day + 1) for c in costs[d]), key=lambda c: (math.isnan(c), c))
        k, allowed = rank_of_quantile(0.99, len(known)), max(1, len(known) // 200)
        near = known[max(0, k - 1 - allowed) : k + allowed]
        assert row["valid_events"] == len(known)
        assert row["threshold"] in near or math.isnan(row["threshold"]) and math.isnan(near[-1])


def test_quantiles_among_infinities_and_huge_values(spark):
    values = [math.inf] * 300 + [-math.inf] * 200 + [1.7e308, -1.7e308] * 50 + [float(i) for i in range(400)] + [math.nan] * 3
    df = spark.createDataFrame([(v,) for v in values], "c double")
    ranked = sorted(values[:-3]) + values[-3:]
    for q in (0.1, 0.25, 0.4, 0.6, 0.65, 0.9, 1.0):
        got, n = exact_quantile(df, "c", q, buckets=8, max_exact=10)
        want = ranked[rank_of_quantile(q, len(ranked)) - 1]
        assert n == len(values) and (got == want or math.isnan(got) and math.isnan(want)), q


def test_rows_behind_the_watermark_are_on_record(spark, tmp_path):
    noon = dt.datetime(2026, 4, 1, 12)
    log = ProgressLog(spark, f"{tmp_path}/progress")
    assert read_progress(spark, f"{tmp_path}/progress").count() == 0
    spark.streams.addListener(log)
    try:
        for batch, hours in enumerate([(0, 1), (5,), (1, 2, 5)]):
            rows = [(f"{batch}-{h}", noon + dt.timedelta(hours=h)) for h in hours]
            spark.createDataFrame(rows, "event_id string, event_ts timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
            stream = dedup_within_watermark(spark.readStream.schema("event_id string, event_ts timestamp").parquet(f"{tmp_path}/feed"))
            query = (stream.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint")
                     .trigger(availableNow=True).start())
            query.awaitTermination()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(log)
    found = read_progress(spark, f"{tmp_path}/progress")
    assert found.agg(F.sum("rows_dropped")).first()[0] == 2  # those of hours 1 and 2 in the last file
    assert found.filter("rows_dropped > 0").select("watermark").collect() == [(noon + dt.timedelta(hours=4),)]
