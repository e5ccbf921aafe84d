"""Support-desk marts: the backlog by day and the time tickets take to close.

A ticket opens at its earliest ``opened_at`` and closes at its latest ``closed_at``, so a reopened
ticket stays open until its last closing. A closing before the opening counts as made at the
opening, closings of unknown tickets are ignored, and repeated rows change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_text, utc_date

_MICROS_PER_HOUR = 3_600_000_000.0


def ticket_spans(tickets: DataFrame, closings: DataFrame, owners: dict[str, Column]) -> DataFrame:
    """``opened`` and ``closed`` (NULL while open) of each ticket, once under each distinct set of ``owners``."""
    owned = tickets.select("ticket_id", "opened_at", *[c.alias(name) for name, c in owners.items()])
    owned = owned.groupBy("ticket_id", *owners).agg(F.min("opened_at").alias("opened_at"))
    opened = owned.groupBy("ticket_id").agg(F.min("opened_at").alias("opened"))
    closed = closings.where(F.col("closed_at").isNotNull()).groupBy("ticket_id").agg(F.max("closed_at").alias("last_closing"))
    spans = opened.join(closed, "ticket_id", "left").select(
        "ticket_id", "opened", F.when(F.col("last_closing").isNotNull(), F.greatest("last_closing", "opened")).alias("closed"))
    return owned.drop("opened_at").join(spans, "ticket_id")


def ticket_backlog_by_day(tickets: DataFrame, closings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Tickets opened, closed and still open at the end of each UTC day, per organisation.

    Tickets are first folded to one row per organisation and day on which something changed (all days
    before ``start`` count as one), so the running total sees days, not tickets. Days without a change
    repeat the open tickets of the day before; days on which all three counts are 0 are left out.
    """
    spans = ticket_spans(tickets, closings, {"org_id": F.col("org_id")})
    day_before = F.lit(start - dt.timedelta(days=1))
    moves = spans.select("org_id", F.explode(F.array(
        F.struct(utc_date("opened").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(utc_date("closed").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("m"))
    changes = (moves.where(F.col("m.day") <= F.lit(end))
               .groupBy("org_id", F.greatest(F.col("m.day"), day_before).alias("day"))
               .agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed")))
    by_day = Window.partitionBy("org_id").orderBy("day")
    until = F.date_sub(F.coalesce(F.lead("day").over(by_day), F.lit(end + dt.timedelta(days=1))), 1)
    running = changes.select("org_id", "day", "opened", "closed", until.alias("until"),
                             F.sum(F.col("opened") - F.col("closed")).over(by_day).alias("open_tickets"))
    days = running.withColumn("backlog_date", F.explode(F.sequence("day", "until")))
    changed = F.col("backlog_date") == F.col("day")
    return (days.select("org_id", "backlog_date", F.when(changed, F.col("opened")).otherwise(0).alias("opened_tickets"),
                        F.when(changed, F.col("closed")).otherwise(0).alias("closed_tickets"), "open_tickets")
            .where((F.col("backlog_date") >= F.lit(start))
                   & (F.greatest("opened_tickets", "closed_tickets", "open_tickets") > 0)))


def ticket_resolution_by_org_month(tickets: DataFrame, closings: DataFrame) -> DataFrame:
    """Mean, median and longest hours from opening to last closing, per organisation, month of closing and severity."""
    spans = ticket_spans(tickets, closings, {"org_id": F.col("org_id"), "severity": F.lower(F.trim("severity"))})
    micros = F.unix_micros("closed") - F.unix_micros("opened")
    closed = spans.where(F.col("closed").isNotNull()).select(
        F.struct("org_id", month_text("closed").alias("month"), "severity").alias("series"), micros.alias("micros"))
    totals = closed.groupBy("series").agg(
        F.count(F.lit(1)).alias("closed_tickets"), F.avg("micros").alias("mean"), F.max("micros").alias("longest"))
    hours = lambda c: F.col(c) / F.lit(_MICROS_PER_HOUR)
    return totals.join(median_per_series(closed, "micros", _MICROS_PER_HOUR), "series").select(
        "series.*", "closed_tickets", F.least(hours("mean"), hours("longest")).alias("mean_hours"),
        hours("median").alias("median_hours"), hours("longest").alias("max_hours"))


def median_per_series(rows: DataFrame, value: str, width: float, series: str = "series") -> DataFrame:
    """Exact ``median`` of a whole-number column per series, without one task seeing a whole series.

    Values are counted in buckets of ``width``; only the buckets that hold the middle ranks are sorted.
    """
    bucketed = rows.select(series, value, F.floor(F.col(value) / F.lit(width)).alias("bucket"))
    counts = bucketed.groupBy(series, "bucket").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(series)
    ranked = counts.select(series, "bucket", "n", F.sum("n").over(whole).alias("total"),
                           F.sum("n").over(whole.orderBy("bucket")).alias("upto"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = ranked.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).select(
        series, "bucket", low.alias("low"), high.alias("high"), (F.col("upto") - F.col("n")).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(series, "bucket").orderBy(value))
    return (bucketed.join(middle, [series, "bucket"]).withColumn("rank", rank)
            .where((F.col("rank") == F.col("low")) | (F.col("rank") == F.col("high")))
            .groupBy(series).agg(F.avg(value).alias("median")))


def user_adoption_by_org_month(events: DataFrame, users: DataFrame) -> DataFrame:
    """Active and generative-AI users per organisation and month, and the share of registered users who are active."""
    active = (events.where(F.col("user_id").isNotNull())
              .groupBy("org_id", month_text("usage_date").alias("month"), "user_id")
              .agg(F.bool_or(F.col("genai_tokens") > 0).alias("genai")))
    registered = users.where(F.col("user_id").isNotNull() & F.col("org_id").isNotNull()).select("org_id", "user_id").distinct()
    months = (active.join(registered.withColumn("known", F.lit(True)), ["org_id", "user_id"], "left")
              .groupBy("org_id", "month")
              .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("genai").alias("genai_users"),
                   F.count("known").alias("known_users")))
    sizes = registered.groupBy("org_id").agg(F.count(F.lit(1)).alias("registered_users"))
    return months.join(sizes, "org_id", "left").select(
        "org_id", "month", "active_users", "genai_users", F.coalesce("registered_users", F.lit(0)).alias("registered_users"),
        (F.col("known_users") / F.col("registered_users")).alias("adoption"))
