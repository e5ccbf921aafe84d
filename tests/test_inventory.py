"""Idle resources on small rows."""

from __future__ import annotations

import datetime as dt

from meterlake.operators.inventory import idle_resources


def test_idle_resources_have_no_use_in_the_window(spark):
    day = dt.date(2026, 5, 31)
    names = ["today", "edge", "before", "never", "later", "before"]
    resources = spark.createDataFrame([(n, "o", None, "compute", "eu", None) for n in names],
                                      "resource_id string, org_id string, resource_type string, service string, region string, created_at timestamp")
    used = {"today": 0, "edge": 13, "before": 14, "later": -1, "unlisted": 30, None: 0}
    events = spark.createDataFrame([(n, day - dt.timedelta(days=d)) for n, d in used.items()], "resource_id string, usage_date date")
    got = {r["resource_id"]: r["last_used_date"] for r in idle_resources(resources, events, day).collect()}
    assert got == {"before": dt.date(2026, 5, 17), "never": None, "later": None}
