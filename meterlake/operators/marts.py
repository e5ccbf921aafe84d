"""Daily, monthly and snapshot marts.

All marts are hash aggregations with map-side partial aggregation, so the hot organisation reaches
the final reducer as one partial row per map task rather than as its raw events. Sums of measures
use :func:`exact_sum`, so a mart does not depend on how its input was partitioned or ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import exact_sum, month_text, utc_date, zero_if_null
from ..schemas import GOLD_COLUMNS, MART_KEYS
from .dedup import dedup_by_key
from .enrich import reduce_to_key


def _gold_sums() -> list:
    return [
        exact_sum("cost_usd_increment").alias("daily_cost_usd"),
        exact_sum("requests").alias("requests"),
        exact_sum("genai_tokens").alias("genai_tokens"),
        exact_sum("carbon_kg").alias("carbon_kg"),
    ]


def daily_measures(valid: DataFrame) -> DataFrame:
    """Per (org_id, service, usage_date): the four measure sums Gold carries, without the anomaly
    flag. Marts that only add measures read this, so they need no cost threshold."""
    return valid.groupBy(*MART_KEYS).agg(*_gold_sums())


def daily_features(silver: DataFrame) -> DataFrame:
    """Per (org_id, service, usage_date): six measure sums and whether any event was anomalous."""
    return silver.groupBy(*MART_KEYS).agg(
        *_gold_sums(),
        exact_sum("cpu_hours").alias("cpu_hours"),
        exact_sum("storage_gb_hours").alias("storage_gb_hours"),
        F.bool_or("cost_anomaly_flag").alias("has_cost_anomaly"),
    )


def org_daily_usage_by_service(features: DataFrame) -> DataFrame:
    """The Gold mart: daily features without CPU and storage hours, typed for serving.

    The grain is already unique after :func:`daily_features`, so no second dedup is planned.
    """
    return features.select(
        "org_id", "service", "usage_date",
        *[F.col(c).cast("double").alias(c) for c in ("daily_cost_usd", "requests", "genai_tokens", "carbon_kg")],
        F.col("has_cost_anomaly").cast("boolean").alias("has_cost_anomaly"),
    ).select(*GOLD_COLUMNS)


def genai_tokens_by_org_date(silver: DataFrame) -> DataFrame:
    """Tokens used and their cost per (org_id, usage_date), over events with tokens > 0."""
    return (silver.filter(F.col("genai_tokens") > 0)
            .groupBy("org_id", "usage_date")
            .agg(exact_sum("genai_tokens").alias("genai_tokens"), exact_sum("cost_usd_increment").alias("cost_usd")))


AMOUNTS = ["revenue_usd", "credits_usd", "taxes_usd"]


def sound_bills(billing: DataFrame) -> DataFrame:
    """Bills with a whole key and no negative amount; the master rules quarantine the others."""
    ok = F.col("org_id").isNotNull() & F.col("month").isNotNull()
    for c in AMOUNTS:
        ok = ok & (F.col(c).isNull() | (F.col(c) >= 0))
    return billing.filter(ok).select("org_id", "month", *AMOUNTS)


def revenue_by_org_month(billing: DataFrame) -> DataFrame:
    """Monthly revenue per (org_id, month as stored): revenue, credits, taxes, net and billed, from one sound bill per key."""
    bills, _ = dedup_by_key(sound_bills(billing), ["org_id", "month"])
    filled = bills.select("org_id", "month", *[zero_if_null(c).alias(c) for c in AMOUNTS])
    net = F.col("revenue_usd") - F.col("credits_usd")
    return filled.withColumn("net_revenue_usd", net).withColumn("billed_usd", net + F.col("taxes_usd"))


def tickets_by_org_date(tickets: DataFrame) -> DataFrame:
    """Tickets opened per (org_id, ticket_date, severity); a re-exported ticket counts once."""
    one, _ = dedup_by_key(tickets.select("ticket_id", "org_id", "opened_at", "severity"), ["ticket_id"])
    return (one.select("org_id", utc_date("opened_at").alias("ticket_date"),
                       F.lower(F.trim(F.col("severity"))).alias("severity"))
            .groupBy("org_id", "ticket_date", "severity")
            .agg(F.count(F.lit(1)).alias("tickets")))


def org_nps_monthly(surveys: DataFrame) -> DataFrame:
    """Net promoter score per (org_id, month) from valid answers (score 0..10, org present)."""
    one, _ = dedup_by_key(surveys.select("survey_id", "org_id", "answered_at", "score"), ["survey_id"])
    valid = one.filter(F.col("org_id").isNotNull() & F.col("score").between(0.0, 10.0))
    agg = (valid.groupBy("org_id", month_text("answered_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("responses"),
                F.count_if(F.col("score") >= 9).alias("promoters"),
                F.count_if(F.col("score") < 7).alias("detractors")))
    return agg.withColumn("nps", F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("responses"))


def org_profile(orgs: DataFrame) -> DataFrame:
    return reduce_to_key(orgs, "org_id", ["region", "plan"])


def monthly_usage(gold: DataFrame) -> DataFrame:
    return (gold.filter(F.col("org_id").isNotNull())
            .groupBy("org_id", month_text("usage_date").alias("month"))
            .agg(exact_sum("daily_cost_usd").alias("usage_cost_usd")))


def usage_meets_billing(gold: DataFrame, revenue: DataFrame) -> DataFrame:
    """Monthly usage cost and billed revenue per (org_id, month) seen by either side."""
    billed = revenue.select("org_id", "month", "revenue_usd", "net_revenue_usd", "billed_usd")
    return monthly_usage(gold).join(billed, ["org_id", "month"], "full")


def org_month_overview(gold: DataFrame, revenue: DataFrame, orgs: DataFrame) -> DataFrame:
    """Usage cost meets billed revenue per (org_id, month), with the organisation's profile."""
    both = usage_meets_billing(gold, revenue)
    return both.join(org_profile(orgs), "org_id", "left").select(
        "org_id", "month", "usage_cost_usd", "revenue_usd", "net_revenue_usd", "billed_usd", "region", "plan")


USAGE_SUMS = ("daily_cost_usd", "requests", "genai_tokens", "carbon_kg")


def usage_by_region_plan_month(gold: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per (region, plan, month): organisations with usage and their summed cost, requests, tokens
    and carbon. Organisations without a profile, and Gold rows without ``org_id``, count under a
    NULL region and plan.

    Gold is first folded to one row per (org_id, month) with partial aggregation, so the join with
    the profile sees organisations x months rows, never events, and the final grouping on a handful
    of (region, plan) values merges per-task partial rows.
    """
    per_org = gold.groupBy("org_id", month_text("usage_date").alias("month")).agg(
        *[exact_sum(c).alias(c) for c in USAGE_SUMS])
    profiled = per_org.join(org_profile(orgs), "org_id", "left")
    return profiled.groupBy("region", "plan", "month").agg(
        F.count("org_id").alias("organisations"),
        exact_sum("daily_cost_usd").alias("cost_usd"),
        *[exact_sum(c).alias(c) for c in USAGE_SUMS[1:]],
    )


def carbon_by_org_month(gold: DataFrame) -> DataFrame:
    """Per (org_id, month, service): carbon in kg and its share of the organisation's month (NULL
    when the month's total is 0). Totals come from a second aggregation joined back on
    (org_id, month): both sides are Gold-sized, and the sums stay order-independent."""
    per = (gold.filter(F.col("org_id").isNotNull())
           .groupBy("org_id", month_text("usage_date").alias("month"), "service")
           .agg(exact_sum("carbon_kg").alias("carbon_kg")))
    totals = per.groupBy("org_id", "month").agg(exact_sum("carbon_kg").alias("_total"))
    return per.join(totals, ["org_id", "month"]).select(
        "org_id", "month", "service", "carbon_kg",
        F.when(F.col("_total") != 0, F.col("carbon_kg") / F.col("_total")).alias("share"))


def org_cost_month_over_month(gold: DataFrame) -> DataFrame:
    """Each organisation's monthly usage cost beside the previous calendar month's: the change in
    USD and as a ratio; NULL where that month has no usage or (ratio) cost 0.

    The window is partitioned by organisation and holds one row per month, so a hot organisation
    adds months, not events, to its task.
    """
    monthly = monthly_usage(gold)
    w = Window.partitionBy("org_id").orderBy("month")
    calendar_prev = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("month").over(w) == calendar_prev, F.lag("usage_cost_usd").over(w))
    out = monthly.withColumn("previous_cost_usd", prev)
    change = F.col("usage_cost_usd") - F.col("previous_cost_usd")
    return out.select("org_id", "month", "usage_cost_usd", "previous_cost_usd", change.alias("change_usd"),
                      F.when(F.col("previous_cost_usd") != 0, change / F.col("previous_cost_usd")).alias("change_ratio"))


def org_month_360(overview: DataFrame, tickets_daily: DataFrame, nps: DataFrame, touches: DataFrame,
                  orgs: DataFrame, touches_from: str = "2026-03") -> DataFrame:
    """One row per (org_id, month) seen by any side: usage, billing, tickets, NPS and touches.

    The sides are stacked and folded by one aggregation on (org_id, month): a single shuffle
    instead of a chain of full outer joins.
    """
    cols = ["usage_cost_usd", "billed_usd", "tickets", "critical_tickets", "responses", "nps", "touches"]

    def side(df: DataFrame, **values) -> DataFrame:
        return df.select("org_id", "month", *[
            (values[c] if c in values else F.lit(None)).cast(_TYPES[c]).alias(c) for c in cols])

    stacked = (
        side(overview, usage_cost_usd=F.col("usage_cost_usd"), billed_usd=F.col("billed_usd"))
        .unionByName(side(
            tickets_daily.filter(F.col("org_id").isNotNull()).withColumn("month", month_text("ticket_date")),
            tickets=F.col("tickets"),
            critical_tickets=F.when(F.col("severity") == "critical", F.col("tickets")).otherwise(F.lit(0))))
        .unionByName(side(nps, responses=F.col("responses"), nps=F.col("nps")))
        .unionByName(side(
            touches.filter(F.col("org_id").isNotNull()).withColumn("month", month_text("touched_at"))
            .filter(F.col("month") >= touches_from),
            touches=F.lit(1)))
    )
    folded = stacked.groupBy("org_id", "month").agg(
        F.max("usage_cost_usd").alias("usage_cost_usd"),
        F.max("billed_usd").alias("billed_usd"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.sum("critical_tickets"), F.lit(0)).cast("bigint").alias("critical_tickets"),
        F.coalesce(F.max("responses"), F.lit(0)).cast("bigint").alias("responses"),
        F.max("nps").alias("nps"),
        F.coalesce(F.sum("touches"), F.lit(0)).cast("bigint").alias("touches"),
    )
    return folded.join(org_profile(orgs), "org_id", "left")


_TYPES = {"usage_cost_usd": "double", "billed_usd": "double", "tickets": "bigint", "critical_tickets": "bigint",
          "responses": "bigint", "nps": "double", "touches": "bigint"}


def service_cost_snapshot(gold: DataFrame, as_of: dt.date, days: int | None = 14) -> DataFrame:
    """Cost per (org_id, service) over the ``days`` days ending at ``as_of`` (all history when None).

    The date filter is on the mart's partition column, so a partitioned Gold table is pruned.
    """
    rows = gold.filter(F.col("org_id").isNotNull() & F.col("service").isNotNull())
    if days is not None:
        rows = rows.filter(F.col("usage_date").between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)))
    return (rows.groupBy("org_id", "service").agg(exact_sum("daily_cost_usd").alias("cost_14d_usd"))
            .select("org_id", F.lit(as_of).alias("as_of_date"), "service", "cost_14d_usd"))


def top_services(snapshot: DataFrame, n: int = 5, org_id: str | None = None) -> DataFrame:
    """Each organisation's ``n`` costliest services: cost descending (NaN first), service ascending."""
    rows = snapshot if org_id is None else snapshot.filter(F.col("org_id") == org_id)
    w = Window.partitionBy("org_id", "as_of_date").orderBy(F.col("cost_14d_usd").desc_nulls_last(), F.col("service").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("org_id", "as_of_date", "service", "cost_14d_usd", F.col("rank").cast("int"))


def schema_version_by_day(bronze: DataFrame) -> DataFrame:
    """Deliveries per (usage_date, schema_version), rows lacking version-2 fields, and share of the day."""
    per = (bronze.groupBy(utc_date("event_ts").alias("usage_date"), "schema_version")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("genai_tokens").isNull() | F.col("carbon_kg").isNull()).alias("missing_v2_fields")))
    day = Window.partitionBy("usage_date")
    return per.withColumn("share", F.col("events") / F.sum("events").over(day))


def revenue_by_marketing_channel(billing: DataFrame, touches: DataFrame) -> DataFrame:
    """Each month's net revenue by the marketing channel that last reached the paying organisation before the month's end.

    An organisation's month counts once, with its greatest net amount. The channel is NULL without an earlier touch, or where the
    month isn't written ``yyyy-MM``. Touches are first folded to the latest of each organisation and month, so the search for the
    last one goes over months, not over touches.
    """
    net = zero_if_null("revenue_usd") - zero_if_null("credits_usd")
    paid = sound_bills(billing).groupBy("org_id", "month").agg(F.max(net).alias("net"))
    latest = F.max_by(F.lower(F.trim("channel")), F.struct("touched_at", -F.col("touch_id")))
    reached = (touches.filter(F.col("org_id").isNotNull()).groupBy("org_id", month_text("touched_at").alias("month"))
               .agg(F.struct(latest.alias("channel")).alias("touch")))
    dated = F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")
    so_far = Window.partitionBy("org_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (paid.filter(dated).join(reached, ["org_id", "month"], "full")
                .withColumn("channel", F.last("touch", ignorenulls=True).over(so_far)["channel"]).filter(F.col("net").isNotNull()))
    undated = paid.filter(~dated).withColumn("channel", F.lit(None).cast("string"))
    return (credited.select("month", "channel", "net").unionByName(undated.select("month", "channel", "net")).groupBy("month", "channel")
            .agg(F.count(F.lit(1)).alias("organisations"), exact_sum("net").alias("net_revenue_usd")))
