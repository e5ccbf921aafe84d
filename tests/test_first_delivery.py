"""Which delivery of an event is kept, by the batch and the stream form of the rule. All events are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.operators.dedup import first_delivery, mark_first_of_new
from meterlake.streaming import ingest

NOON = dt.datetime(2026, 4, 1, 12)
SCHEMA = "event_id string, event_ts timestamp, cost double, ingest_ts timestamp, landing_file string"


def _deliveries(spark, *rows):
    """Deliveries of (event id, day of the event or None, cost, minutes after noon of the arrival)."""
    return spark.createDataFrame(
        [(i, day and NOON.replace(day=day), cost, NOON + dt.timedelta(minutes=m), f"file-{m}") for i, day, cost, m in rows], SCHEMA)


def test_unwanted_deliveries_still_decide_which_is_first(spark):
    rows = _deliveries(spark, ("a", 1, 1.0, 0), ("a", 2, 2.0, 1), ("b", 2, 3.0, 1), ("b", 1, 4.0, 2), (None, 1, 5.0, 0), (None, 2, 6.0, 0), ("c", None, 7.0, 0))
    wanted = F.dayofmonth("event_ts") == 2
    got = first_delivery(rows, wanted=wanted)
    assert got.columns == rows.columns
    assert sorted(r["cost"] for r in got.collect()) == [3.0, 6.0]
    assert got.exceptAll(first_delivery(rows).filter(wanted)).isEmpty()


def test_first_deliveries_of_new_ids_are_marked(spark):
    rows = _deliveries(spark, ("a", 1, 1.0, 3), ("a", 1, 2.0, 1), ("a", None, 3.0, 0), ("seen", 1, 4.0, 0), (None, 1, 5.0, 0), (None, 1, 5.0, 0),
                       (None, None, 6.0, 0), ("b", None, 7.0, 0))
    new = spark.createDataFrame([("a",)], "new_id string")
    both = rows.withColumn("new_id", F.lit(None).cast("string")).unionByName(new, allowMissingColumns=True)
    got = mark_first_of_new(both)
    assert got.count() == 8
    assert sorted(r["cost"] for r in got.filter("is_first").collect()) == [2.0, 5.0, 5.0]


def test_a_batch_is_read_once(spark, tmp_path):
    """The ids that a stream has seen are looked up once for each batch, however many zones it fills."""
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            read.add(1)
            yield row

    given = [{"event_id": f"e{i}", "event_ts": NOON, "ingest_ts": NOON + dt.timedelta(hours=i % 3), "landing_file": "f"} for i in range(30)]
    schema = ingest.DELIVERED_EVENT_SCHEMA
    rows = spark.createDataFrame([{f.name: r.get(f.name) for f in schema.fields} for r in given], schema)
    both = rows.withColumn("new_id", F.lit(None).cast("string")).unionByName(rows.select(F.col("event_id").alias("new_id")), allowMissingColumns=True)
    ingest.EventIngest(spark, str(tmp_path))(spark.createDataFrame(both.rdd.mapPartitions(count), both.schema), 0)
    assert read.value == 60
    assert ingest.read_bronze(spark, str(tmp_path)).count() + ingest.read_late(spark, str(tmp_path)).count() == 30
