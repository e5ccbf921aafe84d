"""Monitoring and evidence: collisions, lateness, hot keys, quality counts and fixed samples.

All are aggregations or bounded top-n selections; none brings a table to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hours_before, utc_date
from ..schemas import EVENT_FIELDS, GOLD_COLUMNS
from .quality import Rule, event_rules, master_rules, rule_counts


def key_collisions(events: DataFrame, key: str = "event_id", payload: Sequence[str] = tuple(EVENT_FIELDS),
                   clock: str = "ingest_ts") -> DataFrame:
    """Ids delivered more than once: deliveries, distinct payloads, and redelivery or conflict.

    A first pass counts ids alone; only deliveries of repeated ids are then compared, so the payloads of all
    others never travel. Payloads compare field by field with NULL equal to NULL and NaN equal to NaN, which is how
    grouping compares values: one aggregation folds each (id, payload) to one row, the next counts them per id.
    """
    keyed = events.filter(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key)
    per_payload = (keyed.join(repeated, key, "left_semi").groupBy(key, *[c for c in payload if c != key])
                   .agg(F.count(F.lit(1)).alias("n"), F.min(clock).alias("lo"), F.max(clock).alias("hi")))
    out = per_payload.groupBy(key).agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("payloads"),
        F.min("lo").alias("first_ingest_ts"), F.max("hi").alias("last_ingest_ts"))
    return out.select(key, "deliveries", "payloads",
                      F.when(F.col("payloads") == 1, "redelivery").otherwise("conflict").alias("kind"),
                      "first_ingest_ts", "last_ingest_ts")


def lateness_audit(events: DataFrame, delays_hours: Sequence[int] = (1, 2, 6, 24)) -> DataFrame:
    """Per arrival day and candidate delay: deliveries, those later than the delay, future-dated
    ones and the largest delay in whole minutes. One aggregation produces every candidate."""
    timed = events.filter(F.col("event_ts").isNotNull()).select(
        utc_date("ingest_ts").alias("ingest_date"),
        (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")).alias("delay_us"))
    us = 3_600_000_000
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay_us") < 0).alias("future_rows"),
            F.max("delay_us").alias("max_delay_us")]
    aggs += [F.count_if(F.col("delay_us") > F.lit(h * us)).alias(f"late_{h}") for h in delays_hours]
    per_day = timed.groupBy("ingest_date").agg(*aggs)
    stacked = per_day.select(
        "ingest_date", "rows", "future_rows", "max_delay_us",
        F.explode(F.array(*[F.struct(F.lit(h).alias("delay_hours"), F.col(f"late_{h}").alias("late_rows"))
                            for h in delays_hours])).alias("c"))
    return stacked.select(
        "ingest_date", F.col("c.delay_hours").cast("int").alias("delay_hours"), F.col("rows").cast("bigint"),
        F.col("c.late_rows").cast("bigint").alias("late_rows"), F.col("future_rows").cast("bigint"),
        F.floor(F.col("max_delay_us") / F.lit(60_000_000)).cast("bigint").alias("max_delay_minutes"))


def watermark_drops(events: DataFrame, delay_hours: float = 1.0, batch_col: str = "landing_file", clock: str = "ingest_ts") -> DataFrame:
    """What a watermark would cost a stream that reads one file per micro-batch: deliveries and those dropped as too late.

    Files come in the order of their first arrival. A batch's watermark is the latest event time of all batches before the
    previous one, cut to the millisecond, less ``delay_hours``; a delivery at or before it is dropped. Returns a row for each
    file: ``batch`` (from 0), ``watermark``, ``deliveries`` and ``dropped_deliveries``.

    Files are put in order day by day and days are chained by one row each, so no task sees all files.
    """
    files = events.groupBy(batch_col).agg(F.min(clock).alias("first"), F.max("event_ts").alias("latest"), F.count(F.lit(1)).alias("deliveries"))
    files = files.withColumn("day", utc_date("first"))
    order = Window.partitionBy("day").orderBy("first", batch_col)
    placed = files.withColumns({"place": F.row_number().over(order), "next": F.lead("first").over(order),
                                "seen": F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -2))})
    days = placed.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.max("latest").alias("latest"),
                                     F.max(F.when(F.col("next").isNotNull(), F.col("latest"))).alias("but_last"))
    chain = Window.orderBy("day")
    earlier, before_last = (chain.rowsBetween(Window.unboundedPreceding, n) for n in (-1, -2))
    days = days.select("day", F.coalesce(F.sum("files").over(earlier), F.lit(0)).alias("files_before"), F.max("latest").over(earlier).alias("all_before"),
                       F.greatest(F.max("latest").over(before_last), F.lag("but_last").over(chain)).alias("but_last_before"))
    known = F.greatest("seen", F.when(F.col("place") == 1, F.col("but_last_before")).otherwise(F.col("all_before")))
    batches = placed.join(days, "day").select(batch_col, (F.col("files_before") + F.col("place") - 1).alias("batch"),
                                              hours_before(F.date_trunc("millisecond", known), delay_hours).alias("watermark"), "deliveries")
    timed = events.select(F.col(batch_col).alias("_file"), "event_ts")
    late = (timed.join(batches.select(F.col(batch_col).alias("_file"), "watermark"), "_file").filter(F.col("event_ts") <= F.col("watermark"))
            .groupBy("_file").agg(F.count(F.lit(1)).alias("dropped")))
    return batches.join(late, F.col(batch_col).eqNullSafe(F.col("_file")), "left").select(
        batch_col, "batch", "watermark", "deliveries", F.coalesce("dropped", F.lit(0)).alias("dropped_deliveries"))


def hot_key_buckets(events: DataFrame, key: str = "org_id", max_rows: int = 10_000) -> DataFrame:
    """Rows per key and how many buckets keep each bucket within ``max_rows``; hot = more than one."""
    counts = events.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    buckets = F.greatest(F.ceil(F.col("events") / F.lit(max_rows)), F.lit(1)).cast("int")
    return counts.select(key, F.col("events").cast("bigint"), buckets.alias("buckets")).withColumn(
        "hot", F.col("buckets") > 1)


def assign_bucket(events: DataFrame, buckets: DataFrame, key: str = "org_id", salt: Sequence[str] = ("event_id",)) -> DataFrame:
    """Spread each key's rows over its buckets by a hash of ``salt``: ``bucket`` in [0, buckets).

    ``buckets`` holds one row per key, so it is as small as the key set; keys without a row get 1.
    """
    b = F.coalesce(F.col("buckets"), F.lit(1))
    return (events.join(buckets.select(key, "buckets"), key, "left")
            .withColumn("bucket", F.pmod(F.xxhash64(*[F.col(c) for c in salt]), b).cast("int"))
            .drop("buckets"))


def quality_summary(checked_events: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and failed per (dataset, rule), for the event rules and every master rule."""
    out = rule_counts(checked_events, "usage_events", event_rules())
    for name, df in masters.items():
        _, rules = master_rules()[name]
        flagged = df.withColumns({r.flag: r.passed() for r in rules})
        out = out.unionByName(rule_counts(flagged, name, rules))
    return out


def top_cost_rows(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` costliest Gold rows (NaN first), ties by org, service and day with NULL last."""
    order = [F.col("daily_cost_usd").desc_nulls_last(), F.col("org_id").asc_nulls_last(),
             F.col("service").asc_nulls_last(), F.col("usage_date").asc_nulls_last()]
    top = gold.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *GOLD_COLUMNS)


def quarantine_sample(quarantine: DataFrame, n: int = 10) -> DataFrame:
    """A fixed sample: the first ``n`` rejected rows by id, reasons, service and org (NULL first)."""
    cols = ["event_id", "quality_issue", "service", "org_id"]
    order = [F.col(c).asc_nulls_first() for c in cols]
    top = quarantine.select(*cols).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *cols)


__all__ = ["Rule", "assign_bucket", "hot_key_buckets", "key_collisions", "lateness_audit", "quality_summary",
           "quarantine_sample", "top_cost_rows"]
