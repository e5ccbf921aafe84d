"""Serving queries: one key's slice of a serving table over a range, newest first.

Each is a filter on the table's leading key columns and its date column, which Parquet row-group
statistics and partition pruning can skip on, then a sort of the one key's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_range(table: DataFrame, keys: Mapping[str, str], range_col: str, start, end,
              cols: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Rows whose ``keys`` match exactly and whose ``range_col`` lies in [start, end]."""
    cond = F.col(range_col).between(F.lit(start), F.lit(end))
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    return table.filter(cond).select(*cols).orderBy(*(order or [F.col(range_col).desc()]))


def usage_in_range(serving: DataFrame, org_id: str, service: str, start: dt.date, end: dt.date) -> DataFrame:
    """Serving query 1: daily cost and usage of one org and service, both bounds inclusive."""
    return key_range(serving, {"org_id": org_id, "service": service}, "usage_date", start, end,
                     ["usage_date", "cost_usd", "requests", "genai_tokens", "carbon_kg"])


def revenue_lookup(revenue: DataFrame, org_id: str, first_month: str, last_month: str) -> DataFrame:
    """Serving query 3: an org's monthly revenue over a month range (``yyyy-MM`` text)."""
    return key_range(revenue, {"org_id": org_id}, "month", first_month, last_month,
                     ["month", "revenue_usd", "credits_usd", "taxes_usd", "net_revenue_usd", "billed_usd"])


def anomaly_lookup(anomalies: DataFrame, org_id: str, service: str, start: dt.date, end: dt.date) -> DataFrame:
    """Serving query 4: an org's cost anomalies on one service over a date range."""
    return key_range(anomalies, {"org_id": org_id, "service": service}, "anomaly_date", start, end,
                     ["anomaly_date", "daily_cost_usd", "score", "method"])


def tickets_lookup(tickets: DataFrame, org_id: str, start: dt.date, end: dt.date) -> DataFrame:
    """Serving query 5a: an org's ticket counts per day and severity, newest day first."""
    return key_range(tickets, {"org_id": org_id}, "ticket_date", start, end,
                     ["ticket_date", "severity", "tickets"],
                     [F.col("ticket_date").desc(), F.col("severity").asc_nulls_last()])


def genai_tokens_lookup(tokens: DataFrame, org_id: str, start: dt.date, end: dt.date) -> DataFrame:
    """Serving query 5b: an org's daily token use and its cost over a date range."""
    return key_range(tokens, {"org_id": org_id}, "usage_date", start, end, ["usage_date", "genai_tokens", "cost_usd"])
