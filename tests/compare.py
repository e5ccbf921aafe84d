"""Row-multiset comparison of a Spark result with a DuckDB result.

Doubles compare with a relative tolerance; NaN equals NaN, and NULL only NULL. Timestamps compare as UTC instants.
Rows are sorted on a canonical form unless the order is part of the result.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pyarrow as pa

TABLES = ["usage_events", "orgs", "org_users", "billing_monthly", "cloud_resources", "support_tickets",
          "nps_surveys", "marketing_touches", "raw_event_lines", "ticket_closings"]


def duckdb_rows(sf_dir: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return float(v) if isinstance(v, Decimal) else v


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*([_norm(v) for v in column.to_pylist()] for column in table.columns)))


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pa.Table, ordered: bool = False, rel: float = 1e-9) -> None:
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(g, e)):
        if not all(_same(a, b, rel) for a, b in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n got {x}\n want {y}")
