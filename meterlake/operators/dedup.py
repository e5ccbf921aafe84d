"""Keeping one row per key.

Deduplication is a ranking window per key. Rows whose key has a NULL part never enter the window:
at scale they would all hash to one task, and they are never merged anyway (events without id) or
are set aside (masters).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def has_null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order_by``.

    ``row_number() == 1`` lets Spark insert a partial per-task limit before the shuffle, so a key
    delivered many times ships few rows. Callers add every column to ``order_by`` when ties must be
    broken the same way under any partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Master dedup: (one row per non-NULL key, rows with a NULL key part set aside).

    When rows for a key disagree, the smallest row in column order is kept, so the survivor does not
    depend on partitioning.
    """
    null_key = has_null_key(keys)
    keyed = df.filter(~null_key)
    order = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return first_per_key(keyed, keys, order), df.filter(null_key)


def payload_hash(events: DataFrame, id_col: str, clock: str, tie: str) -> Column:
    """One hash of all other columns, which settles what ``clock`` and ``tie`` leave open between two deliveries of an id."""
    others = [c for c in events.columns if c not in (id_col, clock, tie)]
    return F.xxhash64(*[x for c in others for x in (F.col(c), F.col(c).isNull())]) if others else F.lit(0)


def first_delivery(events: DataFrame, id_col: str = "event_id", clock: str = "ingest_ts",
                   tie: str = "landing_file", wanted: Column | None = None) -> DataFrame:
    """Event dedup: per non-NULL id the earliest delivery wins (ties: smallest ``tie``); rows
    without id are all kept, each one its own event.

    With ``wanted``, only kept rows that meet it are returned. The others still decide which delivery is first, but
    only what this takes is shuffled of them.

    Further ties go by one hash of the other columns, taken before the shuffle, so only the columns
    that a job needs are shuffled.
    """
    with_id = events.filter(F.col(id_col).isNotNull()).withColumn("_payload", payload_hash(events, id_col, clock, tie))
    order = [F.col(clock).asc_nulls_last(), F.col(tie).asc_nulls_last(), F.col("_payload")]
    without_id = events.filter(F.col(id_col).isNull())
    if wanted is None:
        return first_per_key(with_id, [id_col], order).drop("_payload").unionByName(without_id)
    narrow = [c if c in (id_col, clock, tie) else F.when(wanted, F.col(c)).alias(c) for c in events.columns]
    first = first_per_key(with_id.select(*narrow, "_payload", wanted.alias("_wanted")), [id_col], order)
    return first.filter("_wanted").select(*events.columns).unionByName(without_id.filter(wanted))


def mark_first_of_new(both: DataFrame, id_col: str = "event_id", event_time: str = "event_ts", clock: str = "ingest_ts",
                      tie: str = "landing_file") -> DataFrame:
    """Deliveries with ``is_first``: whether one is the first of an id that is new, or has no id.

    ``both`` holds the deliveries and, for each new id, one row with only its ``new_id``. That row sorts before the id's
    deliveries, so one pass over each id finds the one that follows it, which is the one :func:`first_delivery` keeps.
    Deliveries without event time aren't marked. Rows without id are spread by a hash of what they hold.
    """
    events = both.drop("new_id")
    counted = F.when(F.col(event_time).isNotNull(), F.col(id_col))
    keyed = both.withColumn("_payload", payload_hash(events, id_col, clock, tie)).withColumn("_id", F.coalesce("new_id", counted))
    w = Window.partitionBy("_id", F.when(F.col("_id").isNull(), F.col("_payload"))).orderBy(
        F.col("new_id").isNull(), F.col(clock).asc_nulls_last(), F.col(tie).asc_nulls_last(), F.col("_payload"))
    first = F.col(event_time).isNotNull() & (F.lag("new_id").over(w).isNotNull() | F.col(id_col).isNull())
    return keyed.withColumn("is_first", first).filter(F.col("new_id").isNull()).select(*events.columns, "is_first")


def drop_seen(rows: DataFrame, seen: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows whose non-NULL ``key`` is absent from ``seen``; rows with a NULL key all stay.

    ``seen`` holds every id kept so far and grows with history, while ``rows`` is one batch. The
    history is first probed with the batch's ids (a semi join that adaptive execution broadcasts
    when the batch's ids measure under the broadcast limit, and shuffles otherwise), so the anti
    join only meets the ids the batch repeats and a small batch never shuffles the history.
    """
    with_key = rows.filter(F.col(key).isNotNull())
    repeated = seen.select(key).join(with_key.select(key), key, "left_semi")
    return with_key.join(repeated, key, "left_anti").unionByName(rows.filter(F.col(key).isNull()))
