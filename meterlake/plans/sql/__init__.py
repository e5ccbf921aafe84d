"""DuckDB statements that state what some queries return, over the landing tables as views.

Each ``NAME.sql`` file here computes the rows of the query ``NAME`` independently of Spark; the
tests run both and compare. ``{STEP}`` in a statement stands for the common table expressions of
``steps/STEP.sql``, which the usage statements begin with.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _whole(text: str) -> str:
    steps = {f"{{{p.stem}}}": p.read_text().strip() for p in (_HERE / "steps").glob("*.sql")}
    while found := [name for name in steps if name in text]:
        text = text.replace(found[0], steps[found[0]])
    return text


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, one per ``.sql`` file in this folder."""
    return {p.stem: _whole(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
