"""Bronze events to Silver: normalised, rule-checked, flagged for cost anomalies and enriched.

The anomaly threshold is a global statistic of the valid events, found by distributed selection
before the flag is applied; every other step is a projection, a filter, a join on ``org_id`` or an
aggregation on the daily grain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MEASURES
from .anomaly import exact_quantile, flag_cost_anomaly
from .enrich import enrich_with_org
from .marts import daily_features
from .quality import flag_rules, keep_valid, normalise_usage, quarantine_invalid

VALID_COLUMNS = ["event_id", "org_id", "service", "usage_date", "value_num"] + MEASURES
SILVER_COLUMNS = VALID_COLUMNS + ["cost_anomaly_flag", "region", "plan"]


def checked_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows normalised and carrying the three rule flags and ``quality_issue``."""
    return flag_rules(normalise_usage(bronze))


def valid_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass every rule, with the measures after their zero defaults."""
    return keep_valid(checked_events(bronze))


def quality_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that fail at least one rule, with every reason in ``quality_issue``."""
    return quarantine_invalid(checked_events(bronze))


def cost_threshold(valid: DataFrame, q: float = 0.99, cost: str = "cost_usd_increment") -> tuple[float, int]:
    """(exact discrete q-quantile of valid cost, number of valid events); (0.0, 0) when empty.

    The cost column is cached once for the few selection passes and released after.
    """
    costs = valid.select(F.col(cost).alias(cost)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return exact_quantile(costs, cost, q)
    finally:
        costs.unpersist()


@dataclass
class Silver:
    """Outputs of one Silver build."""

    events: DataFrame
    features: DataFrame
    quarantine: DataFrame
    threshold: float


def build_silver(bronze: DataFrame, orgs: DataFrame, threshold: float | None = None, q: float = 0.99,
                 factor: float = 2.0, one_row_per_org: bool = False) -> Silver:
    """Silver events (valid, flagged, with ``region`` and ``plan``), daily features and quarantine.

    ``threshold`` fixes the cost threshold (incremental refreshes hold it); by default it is the
    exact q-quantile of valid cost. Both outputs keep the three rule flags. The daily features
    are aggregated from the flagged events before enrichment: they use no master attribute, and
    the left join on a one-row-per-key master never changes which events there are. Set
    ``one_row_per_org`` when ``orgs`` is a loaded master.
    """
    checked = checked_events(bronze)
    valid = keep_valid(checked)
    if threshold is None:
        threshold, _ = cost_threshold(valid, q)
    flagged = flag_cost_anomaly(valid, threshold, factor)
    events = enrich_with_org(flagged, orgs, one_per_key=one_row_per_org)
    return Silver(
        events=events,
        features=daily_features(flagged),
        quarantine=quarantine_invalid(checked),
        threshold=threshold,
    )
