"""Attaching master attributes to events.

Each master has one row per key before the join, so a left join can never multiply events. The join
strategy is left to the optimizer: adaptive execution broadcasts a small master. When it has to
shuffle, it splits the hot organisation's partition only if the join reads the master directly, so
pass masters loaded into Bronze, which have one row per key already, with ``one_per_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .dedup import dedup_by_key


def reduce_to_key(master: DataFrame, key: str, cols: list[str]) -> DataFrame:
    keyed, _ = dedup_by_key(master.select(key, *cols), [key])
    return keyed


def _attach(events: DataFrame, master: DataFrame, key: str, cols: list[str], one_per_key: bool) -> DataFrame:
    rows = master.select(key, *cols) if one_per_key else reduce_to_key(master, key, cols)
    return events.join(rows, key, "left")


def enrich_with_org(events: DataFrame, orgs: DataFrame, cols: tuple[str, ...] = ("region", "plan"),
                    one_per_key: bool = False) -> DataFrame:
    """Add the organisation's ``region`` and ``plan``; unknown or NULL ``org_id`` gives NULLs."""
    return _attach(events, orgs, "org_id", list(cols), one_per_key)


def enrich_user_resource(events: DataFrame, users: DataFrame, resources: DataFrame, one_per_key: bool = False) -> DataFrame:
    """Add the user's ``role`` and ``is_active`` and the resource's ``resource_type``.

    The masters' own ``org_id`` is not carried, so it can never replace the event's.
    """
    with_user = _attach(events, users, "user_id", ["role", "is_active"], one_per_key)
    return _attach(with_user, resources, "resource_id", ["resource_type"], one_per_key)
