"""Cost thresholds and anomaly scoring.

The global threshold is an exact discrete percentile found by distributed selection: a quantile
sketch brackets the wanted rank, then histogram passes narrow the bracket until the few values left
can be counted exactly. Each pass is one aggregation whose result has at most ``buckets + 2`` rows,
so no value list ever travels whole to the driver or to one task.

Series methods (z-score, MAD, percentile) score each day of an (org_id, service) series with window
functions partitioned by the series; a series has at most one row per day.
"""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_finite


def rank_of_quantile(q: float, n: int) -> int:
    """1-based rank of the discrete q-quantile: the smallest k with k >= q * n (exact arithmetic)."""
    k = int((Decimal(repr(q)) * n).to_integral_value(rounding=ROUND_CEILING))
    return min(max(k, 1), n)


def exact_quantile(df: DataFrame, col: str, q: float = 0.99, *, buckets: int = 512,
                   max_exact: int = 20_000, accuracy: int = 10_000) -> tuple[float, int]:
    """(smallest value c with at least q x n values <= c, n) over the non-NULL values of ``col``.

    NaN orders above every number. Returns (0.0, 0) when there are no values.
    """
    v = F.col(col)
    num = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    # One pass counts the values and brackets rank k with a sketch over the non-NaN values. The
    # bracket is checked by exact counts below, never trusted: when it misses (many NaNs move k
    # away from q x n), the histogram pass narrows from the side that holds k. Infinities are only counted.
    margin = 3.0 / accuracy
    first = num.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.isnan("v")).alias("nan"),
        F.count_if(F.col("v") == F.lit(math.inf)).alias("above"),
        F.count_if(F.col("v") == F.lit(-math.inf)).alias("below"),
        F.percentile_approx(F.when(is_finite(F.col("v")), F.col("v")), [max(0.0, q - margin), min(1.0, q + margin)],
                            accuracy).alias("b"),
    ).first()
    n, nan, above, below = (int(first[c]) for c in ("n", "nan", "above", "below"))
    if n == 0:
        return 0.0, 0
    k = rank_of_quantile(q, n)
    if k > n - nan:
        return math.nan, n
    if k > n - nan - above:
        return math.inf, n
    if k <= below:
        return -math.inf, n
    k -= below
    finite = num.filter(is_finite(F.col("v")))
    lo, hi = first["b"]
    while True:
        value = _select_in_bracket(finite, k, lo, hi, buckets, max_exact)
        if isinstance(value, float):
            return value, n
        lo, hi = value


def _select_in_bracket(finite: DataFrame, k: int, lo: float, hi: float, buckets: int,
                       max_exact: int) -> float | tuple[float, float]:
    """One narrowing pass: the k-th value, or a tighter (lo, hi) that holds it."""
    v = F.col("v")
    width = hi / buckets - lo / buckets
    if hi > lo and width > 0:
        place = (v - F.lit(lo)) / F.lit(width) if math.isfinite(hi - lo) else v / F.lit(width) - F.lit(lo / width)
        inner = F.least(F.floor(place).cast("int"), F.lit(buckets - 1))
    else:
        inner = F.lit(0)
    bucket = F.when(v < F.lit(lo), F.lit(-1)).when(v > F.lit(hi), F.lit(buckets)).otherwise(inner)
    hist = (finite.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect())
    below = 0
    for row in sorted(hist, key=lambda r: r["b"]):
        if below + row["c"] >= k:
            b_lo, b_hi, count = row["lo"], row["hi"], row["c"]
            if b_lo == b_hi:
                return float(b_lo)
            if count <= max_exact:
                return _kth_in_range(finite, k - below, b_lo, b_hi)
            return float(b_lo), float(b_hi)
        below += row["c"]
    raise AssertionError("rank outside the counted values")


def _kth_in_range(finite: DataFrame, k: int, lo: float, hi: float) -> float:
    """The k-th smallest value inside [lo, hi], from at most ``max_exact`` distinct values."""
    counts = (finite.filter(F.col("v").between(lo, hi)).groupBy("v").count().orderBy("v").collect())
    seen = 0
    for row in counts:
        seen += row["count"]
        if seen >= k:
            return float(row["v"])
    raise AssertionError("rank outside the bracket")


def approx_quantile(df: DataFrame, col: str, q: float = 0.99, accuracy: int = 10_000) -> tuple[float, int]:
    """Sketch-based q-quantile with rank error at most n / accuracy; (0.0, 0) on empty input.

    NaN orders above every number: the sketch runs over the other values at the matching fraction.
    """
    v = F.col(col)
    counts = df.agg(F.count(v).alias("n"), F.count_if(F.isnan(v)).alias("nan")).first()
    n, nan = int(counts["n"]), int(counts["nan"])
    if n == 0:
        return 0.0, 0
    k, m = rank_of_quantile(q, n), n - nan
    if k > m:
        return float("nan"), n
    p = df.agg(F.percentile_approx(F.when(~F.isnan(v), v), F.lit(k / m), accuracy)).first()[0]
    return float(p), n


#: Size of a day's cost sketch: ranks are right within about 0.15 % of all values, in some 60 KB.
SKETCH_SIZE = 4000

COST_SUMMARY = "costs bigint, nan_costs bigint, sketch binary, usage_date date"


def cost_summaries(events: DataFrame, cost: str = "cost_usd_increment") -> DataFrame:
    """One small summary of each day's costs, which can be merged with others: their numbers and a quantile sketch.

    The sketch holds NaN as an infinity, as it would leave NaN out.
    """
    return events.filter(F.col(cost).isNotNull()).groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("costs"), F.count_if(F.isnan(cost)).alias("nan_costs"),
        F.kll_sketch_agg_double(F.nanvl(F.col(cost), F.lit(math.inf)), F.lit(SKETCH_SIZE)).alias("sketch"))


def threshold_by_day(summaries: DataFrame, q: float = 0.99) -> DataFrame:
    """The approximate ``q``-quantile of all costs up to each day: ``usage_date``, ``threshold`` and ``valid_events``.

    ``summaries`` may hold several for a day, as from events that came later. NaN orders above every number. Running
    merges take one task, which sees one summary for each day and never an event.
    """
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE))
    of_day = summaries.groupBy("usage_date").agg(F.sum("costs").alias("costs"), F.sum("nan_costs").alias("nan_costs"), merged.alias("sketch"))
    so_far = Window.orderBy("usage_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = of_day.select("usage_date", F.sum("costs").over(so_far).alias("n"), F.sum("nan_costs").over(so_far).alias("nan"),
                            merged.over(so_far).alias("sketch"))
    found = F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    is_nan = (found == F.lit(math.inf)) & (F.ceil(F.lit(repr(q)).cast("decimal(10,9)") * F.col("n")) > F.col("n") - F.col("nan"))
    return running.select("usage_date", F.when(is_nan, F.lit(math.nan)).otherwise(found).alias("threshold"), F.col("n").alias("valid_events"))


def flag_cost_anomaly(events: DataFrame, threshold: float, factor: float = 2.0,
                      cost: str = "cost_usd_increment") -> DataFrame:
    """``cost_anomaly_flag``: cost strictly above ``factor`` x ``threshold`` (NaN cost is above)."""
    return events.withColumn("cost_anomaly_flag", F.coalesce(F.col(cost) > F.lit(factor * threshold), F.lit(False)))


SERIES = ["org_id", "service"]


def _not_nan_beyond(score: Column, k: float) -> Column:
    return F.coalesce(~F.isnan(score) & (F.abs(score) > F.lit(k)), F.lit(False))


def anomaly_zscore(mart: DataFrame, k: float = 3.0, series: list[str] = SERIES,
                   value: str = "daily_cost_usd") -> DataFrame:
    """Score each day against its series' mean and sample standard deviation."""
    w = Window.partitionBy(*series)
    x = F.col(value)
    sd = F.stddev_samp(x).over(w)
    score = F.when(sd != 0, (x - F.avg(x).over(w)) / sd)
    return (mart.select(*series, "usage_date", value)
            .withColumn("score", score)
            .withColumn("is_anomaly", _not_nan_beyond(F.col("score"), k)))


def anomaly_mad(mart: DataFrame, k: float = 3.5, series: list[str] = SERIES,
                value: str = "daily_cost_usd") -> DataFrame:
    """Robust score 0.6745 (x - median) / MAD (Iglewicz and Hoaglin); NULL when MAD is 0.

    A NaN cost scores NaN, which is beyond every limit, so the day is flagged.
    """
    w = Window.partitionBy(*series)
    x = F.col(value)
    with_median = mart.select(*series, "usage_date", value).withColumn("_m", F.median(x).over(w))
    with_mad = with_median.withColumn("_mad", F.median(F.abs(x - F.col("_m"))).over(w))
    score = F.when(F.col("_mad") != 0, F.lit(0.6745) * (x - F.col("_m")) / F.col("_mad"))
    return (with_mad.withColumn("score", score)
            .withColumn("is_anomaly", F.coalesce(F.abs("score") > F.lit(k), F.lit(False)))
            .drop("_m", "_mad"))


def anomaly_percentile(mart: DataFrame, q: float = 0.9, factor: float = 1.5, series: list[str] = SERIES,
                       value: str = "daily_cost_usd") -> DataFrame:
    """Flag days above ``factor`` x the series' discrete q-percentile p; score = x / p."""
    x = F.col(value)
    ordered = Window.partitionBy(*series).orderBy(x.asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*series)
    need = F.ceil(F.lit(str(q)).cast("decimal(12,9)") * F.count(F.lit(1)).over(whole))
    ranked = (mart.select(*series, "usage_date", value)
              .withColumn("_le", F.count(F.lit(1)).over(ordered))
              .withColumn("_need", need))
    with_p = ranked.withColumn("threshold", F.min(F.when(F.col("_le") >= F.col("_need"), x)).over(whole))
    p = F.col("threshold")
    return (with_p.withColumn("score", F.when(p != 0, x / p))
            .withColumn("is_anomaly", F.coalesce(x > F.lit(factor) * p, F.lit(False)))
            .drop("_le", "_need"))


METHODS = {"zscore": anomaly_zscore, "mad": anomaly_mad, "percentile": anomaly_percentile}


def cost_anomaly_mart(mart: DataFrame, method: str = "zscore") -> DataFrame:
    """Flagged (org_id, service, day) rows of the chosen method, with cost, score and method name."""
    scored = METHODS[method](mart)
    return (scored.filter(F.col("is_anomaly") & F.col("org_id").isNotNull() & F.col("service").isNotNull())
            .select("org_id", "service", F.col("usage_date").alias("anomaly_date"), "daily_cost_usd",
                    "score", F.lit(method).alias("method")))
