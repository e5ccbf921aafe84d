"""Declared schemas, natural keys and rule names of the usage and cost lake.

Every reader in the library applies one of these schemas; nothing is inferred at ingest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 15 fields of a usage event: the superset of schema versions 1 and 2.
USAGE_EVENT_SCHEMA = _struct(
    ("event_id", S),
    ("org_id", S),
    ("user_id", S),
    ("resource_id", S),
    ("service", S),
    ("event_ts", TS),
    ("schema_version", I),
    ("value", S),
    ("unit", S),
    ("cost_usd_increment", D),
    ("requests", D),
    ("cpu_hours", D),
    ("storage_gb_hours", D),
    ("genai_tokens", D),
    ("carbon_kg", D),
)
EVENT_FIELDS = [f.name for f in USAGE_EVENT_SCHEMA.fields]

# The six numeric measures of an event; NULL becomes 0.0 during normalisation.
MEASURES = ["cost_usd_increment", "requests", "cpu_hours", "storage_gb_hours", "genai_tokens", "carbon_kg"]

# A delivered event as it lands: the 15 fields plus its arrival time and the file that carried it.
DELIVERED_EVENT_SCHEMA = T.StructType(
    USAGE_EVENT_SCHEMA.fields
    + [T.StructField("ingest_ts", TS, True), T.StructField("landing_file", S, True)]
)

ORGS_SCHEMA = _struct(
    ("org_id", S), ("org_name", S), ("industry", S), ("region", S), ("plan", S), ("nps_score", D)
)
USERS_SCHEMA = _struct(("user_id", S), ("org_id", S), ("role", S), ("is_active", S))
BILLING_SCHEMA = _struct(
    ("org_id", S), ("month", S), ("revenue_usd", D), ("credits_usd", D), ("taxes_usd", D), ("currency", S)
)
RESOURCES_SCHEMA = _struct(
    ("resource_id", S), ("org_id", S), ("resource_type", S), ("service", S), ("region", S), ("created_at", TS)
)
TICKETS_SCHEMA = _struct(
    ("ticket_id", L), ("org_id", S), ("user_id", S), ("opened_at", TS), ("severity", S),
    ("category", S), ("subject", S), ("status", S),
)
SURVEYS_SCHEMA = _struct(
    ("survey_id", L), ("org_id", S), ("user_id", S), ("answered_at", TS), ("score", D), ("comment", S)
)
TOUCHES_SCHEMA = _struct(("touch_id", L), ("org_id", S), ("touched_at", TS), ("channel", S), ("campaign", S))


@dataclass(frozen=True)
class TableSpec:
    """A master table: its name in the lake, its declared schema and its natural key."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]


ORGS = TableSpec("orgs", ORGS_SCHEMA, ("org_id",))
USERS = TableSpec("org_users", USERS_SCHEMA, ("user_id",))
BILLING = TableSpec("billing_monthly", BILLING_SCHEMA, ("org_id", "month"))
RESOURCES = TableSpec("cloud_resources", RESOURCES_SCHEMA, ("resource_id",))
TICKETS = TableSpec("support_tickets", TICKETS_SCHEMA, ("ticket_id",))
SURVEYS = TableSpec("nps_surveys", SURVEYS_SCHEMA, ("survey_id",))
TOUCHES = TableSpec("marketing_touches", TOUCHES_SCHEMA, ("touch_id",))

CORE_MASTERS = (ORGS, USERS, BILLING)
EXTRA_MASTERS = (RESOURCES, TICKETS, SURVEYS, TOUCHES)

# Names of the three event quality rules, in the order their reasons are reported.
RULE_EVENT_ID = "event_id_null"
RULE_COST = "cost_lt_-0.01"
RULE_UNIT = "unit_null_with_value"

# Reasons written to the ingest-rejects quarantine.
REASON_NO_EVENT_TS = "event_ts_null"
REASON_MALFORMED = "malformed_record"

# Gold mart grain and measures.
MART_KEYS = ["org_id", "service", "usage_date"]
GOLD_COLUMNS = MART_KEYS + ["daily_cost_usd", "requests", "genai_tokens", "carbon_kg", "has_cost_anomaly"]
