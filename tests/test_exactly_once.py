"""Streams that read Bronze while it grows count each event once, wherever the ingest stops. All events are made up."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterlake.plans import jobs
from meterlake.schemas import DELIVERED_EVENT_SCHEMA
from meterlake.sources.batches import write_batch
from meterlake.sources.versioned import PartedTable, child_dirs
from meterlake.streaming import ingest, live

NOON = dt.datetime(2026, 4, 1, 12)


def _land(spark, path: str, deliveries: list[tuple]) -> None:
    """One landing file of deliveries (event id, cost, minutes after noon)."""
    rows = [{"event_id": i, "org_id": "org", "service": "compute", "event_ts": NOON, "cost_usd_increment": cost, "requests": 1.0, "schema_version": 1,
             "ingest_ts": NOON + dt.timedelta(minutes=minutes), "landing_file": f"file-{minutes}"} for i, cost, minutes in deliveries]
    full = [{f.name: r.get(f.name) for f in DELIVERED_EVENT_SCHEMA.fields} for r in rows]
    spark.createDataFrame(full, DELIVERED_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


class Stopped(ingest.EventIngest):
    """Stops before a batch is noted as done."""

    def record(self, rows, batch_id):
        raise RuntimeError("stopped")


class StoppedEarlier(ingest.EventIngest):
    """Stops once Bronze is written, before the late quarantine."""

    def __call__(self, batch, batch_id):
        real = ingest.write_batch

        def stop(df, path, number, *more):
            if path == self.paths.late:
                raise RuntimeError("stopped")
            real(df, path, number, *more)

        ingest.write_batch = stop
        try:
            super().__call__(batch, batch_id)
        finally:
            ingest.write_batch = real


@pytest.mark.parametrize("stopped", [Stopped, StoppedEarlier])
def test_later_streams_count_each_event_once(spark, tmp_path, stopped):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")

    def later_streams():
        served = live.stream_to_serving(spark, lake, f"{tmp_path}/serving", f"{tmp_path}/c1").first()
        alerts = live.live_anomaly_alerts(spark, lake, f"{tmp_path}/alerts", f"{tmp_path}/c2").count()
        metrics = live.live_usage_metrics(spark, lake, f"{tmp_path}/metrics", f"{tmp_path}/c3").first()
        return served["requests"], served["cost_usd"], alerts, metrics["events"], metrics["cost_usd"]

    run = lambda **more: ingest.ingest_usage_stream(spark, landing, lake, f"{tmp_path}/c0", **more)
    _land(spark, landing, [("a", 5.0, 1), ("a", 7.0, 0), (None, 1.0, 1)])  # rules leave out events without id
    with pytest.raises(StreamingQueryException, match="stopped"):
        run(body=stopped)
    assert later_streams() == (1.0, 7.0, 1, 2, 8.0)
    run()
    assert later_streams() == (1.0, 7.0, 1, 2, 8.0)
    _land(spark, landing, [("a", 9.0, 2), ("b", 4.0, 2), ("b", 4.0, 2)])
    run()
    run()
    assert later_streams() == (2.0, 11.0, 2, 3, 12.0)
    assert ingest.read_bronze(spark, lake).count() == 3


def test_bronze_and_late_events_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    both, real, lake = threading.Barrier(2), ingest.write_batch, str(tmp_path / "lake")

    def write(df, path, number):
        if "rejects" not in path:
            both.wait(60)  # fails unless the other one begins before this one has ended
        real(df, path, number)

    monkeypatch.setattr(ingest, "write_batch", write)
    _land(spark, str(tmp_path / "landing"), [("a", 1.0, 0), ("b", 1.0, 90)])
    ingest.ingest_usage_stream(spark, str(tmp_path / "landing"), lake, f"{tmp_path}/c0")
    assert [r["event_id"] for r in ingest.read_bronze(spark, lake).collect()] == ["a"]
    assert [r["event_id"] for r in ingest.read_late(spark, lake).collect()] == ["b"]


def test_serving_and_alerts_follow_bronze_at_the_same_time(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2)
    monkeypatch.setattr(live, "ingest_usage_stream", lambda *a, **b: None)
    for name in ("stream_to_serving", "live_anomaly_alerts"):
        monkeypatch.setattr(live, name, lambda *a, **b: both.wait(30))  # fails unless both are under way
    live.run_usage_streams(spark, str(tmp_path / "landing"), str(tmp_path / "lake"))


def test_masters_load_while_events_are_taken_in(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2)
    for name in ("ingest_masters", "ingest_usage_stream"):
        monkeypatch.setattr(jobs, name, lambda *a, name=name, **b: both.wait(30) >= 0 and name)
    monkeypatch.setattr(jobs, "run_silver", lambda *a: jobs.Silver(None, None, None, 1.5))
    monkeypatch.setattr(jobs, "run_gold", lambda *a: "gold")
    run = jobs.run_lake(spark, {}, str(tmp_path / "landing"), str(tmp_path / "lake"))
    assert (run.masters, run.gold, run.threshold) == ("ingest_masters", "gold", 1.5)


def test_a_rerun_is_compared_with_one_shuffle(spark, capsys):
    rows = lambda *values: spark.createDataFrame([(k, v) for k, v in values], "k string, v double")
    nan = float("nan")
    before = rows(("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", None), ("c", nan), ("d", 0.0), (None, 2.0))
    after = rows(("a", 1.0), ("b", None), ("c", nan), ("d", -0.0), ("e", 3.0), (None, 2.0), (None, 2.0))
    diff = jobs.rerun_diff(before, after, ["k", "v"])
    capsys.readouterr()
    diff.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(map(str, map(tuple, diff.collect()))) == sorted(map(str, [
        ("before_only", "a", 1.0), ("before_only", "a", 1.0), ("after_only", "e", 3.0), ("after_only", None, 2.0)]))


def test_a_staged_batch_is_completed_as_it_was(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "zone")
    rows = spark.range(100).withColumn("ingest_date", F.expr("date'2026-04-01' + cast(id % 4 as int)"))
    moved = []

    def some_files(spark_, zone, batch):
        moved.append(batch)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("meterlake.sources.batches.complete_batch", some_files)
        with pytest.raises(RuntimeError):
            write_batch(rows, path, 7)
    assert moved == [7] and child_dirs(spark, path) == []
    write_batch(rows.limit(0), path, 7)  # what was staged counts
    write_batch(rows, path, 7)
    assert spark.read.parquet(path).groupBy("batch_id").count().collect() == [(7, 100)]


def test_upserts_write_only_changed_days(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "table"), ["k", "day"], "day")
    rows = lambda *r: spark.createDataFrame([(k, dt.date(2026, 4, d), v) for k, d, v in r], "k string, day date, v double")
    read = lambda version=None: {(r["k"], r["day"].day, r["v"]) for r in table.read(version).collect()}
    assert table.read() is None
    table.upsert(rows(("a", 1, 1.0), ("b", 1, None), ("a", 2, 3.0)))
    table.upsert(rows(("a", 1, 1.0), ("a", 2, 4.0), ("c", 3, 5.0)))
    assert read() == {("a", 1, 1.0), ("b", 1, None), ("a", 2, 4.0), ("c", 3, 5.0)}
    assert set(child_dirs(spark, f"{tmp_path}/table/version=1")) == {"day=2026-04-02", "day=2026-04-03"}
    assert ("a", 2, 3.0) in read(0)
    table.insert_if_absent(rows(("a", 2, 9.0), ("b", 2, 9.0)))
    assert {x for x in read() if x[1] == 2} == {("a", 2, 4.0), ("b", 2, 9.0)}
    for i in range(4):
        table.upsert(rows(("a", 2, float(i))))
    held = [v for v in table.versions() if "day=2026-04-02" in child_dirs(spark, f"{tmp_path}/table/version={v}")]
    assert len(held) <= 2 and ("a", 2, 3.0) in read()


def test_a_batch_has_one_file_for_each_day(spark, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    noon = "timestamp'2026-04-01 12:00:00' + make_dt_interval(cast(id % 3 as int)) event_ts"
    rows = spark.range(600).selectExpr("format_string('e%d', id) event_id", noon, "'f' landing_file").withColumn("ingest_ts", F.col("event_ts"))
    rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in ingest.DELIVERED_EVENT_SCHEMA.fields]).repartition(6).write.parquet(landing)
    ingest.ingest_usage_stream(spark, landing, lake, f"{tmp_path}/checkpoint")
    bronze = ingest.read_bronze(spark, lake)
    assert bronze.count() == 600
    assert bronze.select(F.input_file_name()).distinct().count() == 3
