"""Questions about the resource inventory that usage answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def idle_resources(resources: DataFrame, events: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Inventory resources without usage in the ``days`` days up to ``as_of``, with the day of their last use.

    Each resource appears once, with the attributes of one of its inventory rows; usage after ``as_of`` is ignored.
    """
    used = (events.where((F.col("usage_date") <= F.lit(as_of)) & F.col("resource_id").isNotNull())
            .groupBy("resource_id").agg(F.max("usage_date").alias("last_used_date")))
    attributes = ["org_id", "resource_type", "service", "region", "created_at"]
    listed = resources.groupBy("resource_id").agg(F.min(F.struct(*attributes)).alias("row"))
    return (listed.join(used, "resource_id", "left")
            .where(F.col("last_used_date").isNull() | (F.col("last_used_date") <= F.lit(as_of - dt.timedelta(days=days))))
            .select("resource_id", "last_used_date", *[F.col(f"row.{a}").alias(a) for a in attributes]))
