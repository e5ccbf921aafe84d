"""Event normalisation, lateness, quality rules and the master-data rules.

Rules are plain boolean columns. A rule that would evaluate to NULL counts as failed, so valid and
rejected rows always add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, hours_before, parse_decimal_comma, utc_date, zero_if_null
from ..schemas import MEASURES, RULE_COST, RULE_EVENT_ID, RULE_UNIT


def normalise_usage(events: DataFrame) -> DataFrame:
    """Add ``value_num`` and ``usage_date`` and default the six measures to 0.0.

    Version-1 rows, which lack tokens and carbon, then look like version-2 rows.
    """
    return events.withColumns(
        {"value_num": parse_decimal_comma("value"), "usage_date": utc_date("event_ts")}
        | {m: zero_if_null(m) for m in MEASURES if m in events.columns}
    )


def late_flag(event_ts: str | Column = "event_ts", clock: str | Column = "ingest_ts",
              allowed_hours: float = 1.0) -> Column:
    """True when the event is strictly older than ``allowed_hours`` at ``clock``.

    Exactly ``allowed_hours`` old is on time; events dated after the clock are on time.
    """
    return F.coalesce(col_of(event_ts) < hours_before(clock, allowed_hours), F.lit(False))


@dataclass(frozen=True)
class Rule:
    """A named row check. ``check`` is true when the row passes."""

    name: str
    flag: str
    check: Column

    def passed(self) -> Column:
        return F.coalesce(self.check, F.lit(False))


def event_rules(min_cost: float = -0.01) -> list[Rule]:
    """The three event rules, in reporting order. Applied after ``normalise_usage``.

    NaN cost passes the cost rule because NaN orders above every number.
    """
    return [
        Rule(RULE_EVENT_ID, "rule_event_id_ok", F.col("event_id").isNotNull()),
        Rule(RULE_COST, "rule_cost_ok", F.col("cost_usd_increment") >= F.lit(min_cost)),
        Rule(RULE_UNIT, "rule_unit_ok", F.col("value_num").isNull() | F.col("unit").isNotNull()),
    ]


def reasons(rules: Sequence[Rule], from_flags: bool = True) -> Column:
    """Failed rule names joined by ';' in rule order; NULL when every rule passes."""
    parts = [F.when(~(F.col(r.flag) if from_flags else r.passed()), F.lit(r.name)) for r in rules]
    joined = F.concat_ws(";", *parts)
    return F.when(joined != "", joined)


def flag_rules(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Record each rule outcome as a never-NULL flag column, plus ``quality_issue``."""
    rules = list(rules or event_rules())
    flagged = df.withColumns({r.flag: r.passed() for r in rules})
    return flagged.withColumn("quality_issue", reasons(rules))


def all_pass(rules: Sequence[Rule] | None = None) -> Column:
    cond = F.lit(True)
    for r in rules or event_rules():
        cond = cond & F.col(r.flag)
    return cond


def keep_valid(flagged: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    return flagged.filter(all_pass(rules))


def quarantine_invalid(flagged: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    return flagged.filter(~all_pass(rules))


# Master-data rules: table name -> (row key expression, [rules]). A NULL measure passes.
def _in_range(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNull() | F.col(c).between(lo, hi)


def _at_least(cols: Sequence[str], lo: float) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c).isNull() | (F.col(c) >= lo))
    return cond


def master_rules() -> dict[str, tuple[Column, list[Rule]]]:
    org_present = Rule("org_id_null", "rule_org_id_ok", F.col("org_id").isNotNull())
    return {
        "orgs": (F.col("org_id"), [
            org_present,
            Rule("nps_out_of_range", "rule_nps_ok", _in_range("nps_score", -100.0, 100.0)),
        ]),
        "org_users": (F.col("user_id"), [org_present]),
        "billing_monthly": (F.concat(F.col("org_id"), F.lit("|"), F.col("month")), [
            org_present,
            Rule("amount_lt_0", "rule_amount_ok", _at_least(["revenue_usd", "credits_usd", "taxes_usd"], 0.0)),
        ]),
        "nps_surveys": (F.col("survey_id").cast("string"), [
            org_present,
            Rule("score_out_of_range", "rule_score_ok", _in_range("score", 0.0, 10.0)),
        ]),
    }


def validate_master(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """(rows meeting every rule of the table, failures as table_name, row_key, reasons)."""
    key, rules = master_rules()[table_name]
    flagged = df.withColumns({r.flag: r.passed() for r in rules})
    ok = flagged.filter(all_pass(rules)).drop(*[r.flag for r in rules])
    failed = flagged.filter(~all_pass(rules)).select(
        F.lit(table_name).alias("table_name"), key.alias("row_key"), reasons(rules).alias("reasons")
    )
    return ok, failed


def load_rules(table_name: str, keys: Sequence[str]) -> list[Rule]:
    """The rules a row must meet to be loaded: every part of its key is present, and the table's own rules."""
    own = master_rules().get(table_name, (None, []))[1]
    named = {r.name for r in own}
    present = [Rule(f"{k}_null", f"rule_{k}_present", F.col(k).isNotNull()) for k in keys if f"{k}_null" not in named]
    return present + own


def rule_counts(flagged: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows checked and failed per rule, every rule present even with no failure.

    One pass: the flags are summed in a single aggregation, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")] + [
        F.sum(F.when(F.col(r.flag), 0).otherwise(1)).cast("bigint").alias(f"failed_{i}") for i, r in enumerate(rules)
    ]
    wide = flagged.agg(*aggs)
    stacked = wide.select(
        "rows_checked",
        F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.coalesce(F.col(f"failed_{i}"), F.lit(0)).alias("rows_failed"))
            for i, r in enumerate(rules)
        ])).alias("r"),
    )
    return stacked.select(
        F.lit(dataset).alias("dataset"), F.col("r.rule").alias("rule"),
        F.col("rows_checked").cast("bigint").alias("rows_checked"), F.col("r.rows_failed").cast("bigint").alias("rows_failed"),
    )
