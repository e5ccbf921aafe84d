"""Column expressions shared by batch and streaming jobs. All are built-in Spark SQL functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number between white space: optional sign, digits with at most one point. No exponent, no grouping.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# Exact sums go through this decimal type: 28 integer digits and 10 fraction digits.
_COARSE, _FINE = "decimal(28,10)", "decimal(38,30)"

#: Values up to this size are added exactly as decimals.
_EXACT_BELOW = 1e17

#: Below this size, values of at most eight decimal places are added as whole numbers, which is much faster than decimals.
_SHORT_BELOW, _PLACES = 1e7, 100_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: str | Column) -> Column:
    """Text measure to double: every ',' becomes '.', outer white space is ignored.

    Anything that is not then a plain decimal number ('n/a', empty, '1.234,5') gives NULL, so no
    thousands separator is ever guessed: '1,234' is 1.234.
    """
    text = F.translate(col_of(c), ",", ".")
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def zero_if_null(c: str | Column) -> Column:
    """NULL becomes 0.0; NaN stays NaN (unlike ``fillna``)."""
    return F.coalesce(col_of(c).cast("double"), F.lit(0.0))


def utc_date(c: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(col_of(c))


def month_text(c: str | Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def hours_before(ts: str | Column, hours: int | float) -> Column:
    """``ts`` minus a whole number of microseconds worth ``hours`` hours."""
    return col_of(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of doubles.

    A value is added as two decimals, one with ten places and one with what these leave out, so the
    result is the same for any partitioning or row order and small values aren't lost. Short values are
    added as two integers instead, one before and one after the point, with the same result. Values of
    1e17 and more are added as doubles. NaN or an infinity anywhere makes the result follow IEEE
    rules, as a double sum would. NULL when every input is NULL.
    """
    x = col_of(c)
    units = F.rint(x * F.lit(float(_PLACES)))
    short = (F.abs(x) < F.lit(_SHORT_BELOW)) & (x == units / F.lit(float(_PLACES)))  # false for NaN
    exact = is_finite(x) & (F.abs(x) < F.lit(_EXACT_BELOW))
    whole = F.when(short, units).cast("bigint")
    before = F.sum(F.call_function("div", whole, F.lit(_PLACES)))
    after = F.sum(whole % F.lit(_PLACES))
    coarse = F.when(exact & ~short, x).cast(_COARSE)
    fine = F.when(exact & (x != coarse.cast("double")), x - coarse.cast("double")).cast(_FINE)  # NULL for most, which sums skip
    zero = lambda part, kind: F.coalesce(part, F.lit(0)).cast(kind)
    places = zero(before, "decimal(19,0)") + zero(after, "decimal(19,0)") * F.lit(Decimal(1) / _PLACES) + zero(F.sum(coarse), "decimal(37,10)")
    parts = [F.sum(fine).cast("double"), F.sum(F.when(x.isNotNull() & ~exact, x))]
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts), places.cast("double"))
    return F.when(F.count(x) > 0, total)
