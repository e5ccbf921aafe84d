"""Sorting delivered events into Bronze, late quarantine and rejects, batch form.

The streaming ingest applies the same rules micro-batch by micro-batch; this form applies them to a
whole delivery table at once and gives the same rows.

Every delivery ends in exactly one place: rows without event time are rejected; of the rest, later
deliveries of an id already kept are dropped as repeats; a kept row is late when it arrived more
than the allowed delay after its event time, else it is Bronze.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..schemas import EVENT_FIELDS, REASON_NO_EVENT_TS
from .dedup import first_delivery
from .quality import late_flag

BRONZE_COLUMNS = EVENT_FIELDS + ["is_late_data", "ingest_ts", "source_file", "ingest_date"]
REJECT_COLUMNS = EVENT_FIELDS + ["reason", "ingest_ts", "source_file", "ingest_date"]


@dataclass
class Deliveries:
    """Where the deliveries went. ``kept`` is Bronze and late together, one row per kept event."""

    bronze: DataFrame
    late: DataFrame
    rejects: DataFrame
    kept: DataFrame


def with_delivery_lineage(events: DataFrame, source: str = "landing_file") -> DataFrame:
    """Lineage of a delivery: its arrival time is ``ingest_ts``, its file ``source_file``."""
    return events.withColumn("source_file", F.col(source)).withColumn("ingest_date", utc_date("ingest_ts"))


def reject_timeless(events: DataFrame) -> DataFrame:
    """Deliveries without event time, with reason ``event_ts_null``; repeats are kept."""
    return (with_delivery_lineage(events.filter(F.col("event_ts").isNull()))
            .withColumn("reason", F.lit(REASON_NO_EVENT_TS))
            .select(*[c for c in REJECT_COLUMNS if c not in EVENT_FIELDS or c in events.columns]))


def sort_deliveries(events: DataFrame, clock: str | Column = "ingest_ts", allowed_hours: float = 1.0,
                    source: str = "landing_file", wanted: Column | None = None) -> Deliveries:
    """Split a delivery table (15 fields, ``ingest_ts`` and its file) the way the ingest stream does.

    Dedup runs before the lateness check, so a late first delivery is quarantined and its on-time
    repeat is still dropped. Fields that ``events`` lacks are left out; jobs that need few pass only these, as ties
    between deliveries are settled by all columns there are. With ``wanted``, only kept events that meet it are returned.
    """
    own = [c for c in BRONZE_COLUMNS if c not in EVENT_FIELDS or c in events.columns]
    timed = events.filter(F.col("event_ts").isNotNull())
    kept = first_delivery(timed, tie=source, wanted=wanted)
    flagged = (with_delivery_lineage(kept, source)
               .withColumn("is_late_data", late_flag("event_ts", clock, allowed_hours))
               .select(*own))
    return Deliveries(
        bronze=flagged.filter(~F.col("is_late_data")),
        late=flagged.filter(F.col("is_late_data")),
        rejects=reject_timeless(events),
        kept=flagged,
    )


def ingest_balance(events: DataFrame, allowed_hours: float = 1.0) -> DataFrame:
    """One row accounting for every delivery: rejected, dropped repeat, late or Bronze.

    The deliveries and the kept rows are stacked and folded by one global aggregation (partial
    sums per task, one row per task to the final step); the counts add up to the input rows.
    """
    timed = F.col("event_ts").isNotNull()
    kept = first_delivery(events.filter(timed))
    late = late_flag("event_ts", "ingest_ts", allowed_hours)
    stacked = events.select(
        F.lit(1).alias("input"), F.when(~timed, 1).otherwise(0).alias("rejected"),
        F.when(timed, 1).otherwise(0).alias("timed"), F.lit(0).alias("kept"), F.lit(0).alias("late"),
        F.lit(0).alias("null_id"),
    ).unionByName(kept.select(
        F.lit(0).alias("input"), F.lit(0).alias("rejected"), F.lit(0).alias("timed"), F.lit(1).alias("kept"),
        F.when(late, 1).otherwise(0).alias("late"),
        F.when(~late & F.col("event_id").isNull(), 1).otherwise(0).alias("null_id"),
    ))
    s = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("input", "rejected", "timed", "kept", "late", "null_id")}
    return stacked.agg(
        s["input"].alias("input_rows"),
        s["rejected"].alias("rejected_rows"),
        (s["timed"] - s["kept"]).alias("repeat_rows"),
        s["late"].alias("late_rows"),
        (s["kept"] - s["late"]).alias("bronze_rows"),
        s["null_id"].alias("null_id_rows"),
    )
