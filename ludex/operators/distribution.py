"""Distributions: equal-width histograms and exact order statistics.

Histograms: n equal-width bins span the observed minimum to maximum; bin b
holds [lo_b, lo_b + width) and the last bin also holds the maximum.  Constant
input spans v - 0.5 .. v + 0.5.  Every bin gets a row (count 0 when empty);
empty input gives no rows.  Values are assigned as NumPy does: a first guess
from the scaled offset, corrected against the computed bin edges.

Order statistics are exact and distributed: values are range-sorted and
numbered densely (see ``ordering.with_rows_before``), and the quantile at
probability p interpolates linearly between positions floor((n-1)p) and the
next one.  Nothing is gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.ordering import with_rows_before

HISTOGRAM_COLUMNS = "bin int, lo double, hi double, count bigint"


def _finite(values: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return values.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))


def equal_width_histogram(values: DataFrame, col: str, n: int) -> DataFrame:
    """(bin, lo, hi, count) for ``n`` equal-width bins over a numeric column (nulls ignored)."""
    spark = values.sparkSession
    v = _finite(values, col)
    bounds = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_COLUMNS)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / n
    norm = n / (hi - lo)

    def edge(b: Column) -> Column:
        return F.when(b >= n, F.lit(hi)).otherwise(b.cast("double") * F.lit(step) + F.lit(lo))

    guess = F.least(F.floor((F.col("x") - F.lit(lo)) * F.lit(norm)).cast("int"), F.lit(n - 1))
    staged = v.select("x", guess.alias("_b"))
    staged = staged.withColumn("_b", F.when(F.col("x") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    staged = staged.withColumn(
        "_b", F.when((F.col("x") >= edge(F.col("_b") + 1)) & (F.col("_b") != n - 1), F.col("_b") + 1).otherwise(F.col("_b"))
    )
    counts = staged.groupBy(F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(n).select(F.col("id").cast("int").alias("bin"))
    lo_b = F.col("bin").cast("double") * F.lit(step) + F.lit(lo)
    return bins.join(counts, "bin", "left").select(
        "bin", lo_b.alias("lo"), (lo_b + F.lit(step)).alias("hi"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    ).orderBy("bin")


def _lerp(a: Column, b: Column, t: float) -> Column:
    if t >= 0.5:
        return b - (b - a) * F.lit(1.0 - t)
    return a + (b - a) * F.lit(t)


def order_statistics(values: DataFrame, col: str, probs: dict[str, float], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row: the exact linearly interpolated quantile for each named probability, plus ``extra`` aggregates over x."""
    v = _finite(values, col)
    # equal values count as one row, so a price that most games share is no heavier than any other
    placed = with_rows_before(v.groupBy("x").agg(F.count(F.lit(1)).alias("_n")), ["x"], "_n", "_before")
    n = placed.agg(F.sum("_n")).first()[0] or 0
    summary = v.agg(*[expr.alias(name) for name, expr in (extra or {}).items()], F.lit(1).alias("_all"))
    if n == 0:
        return summary.select(*(extra or {}), *[F.lit(None).cast("double").alias(name) for name in probs])
    picks: dict[int, str] = {}
    plans = []
    for name, p in probs.items():
        r = (n - 1) * p
        below = int(math.floor(r))
        above = min(below + 1, n - 1)
        picks.setdefault(below, f"_v{below}")
        picks.setdefault(above, f"_v{above}")
        plans.append((name, below, above, r - below))
    holds = {i: (F.col("_before") <= i) & (F.col("_before") + F.col("_n") > i) for i in picks}
    picked = placed.agg(*[F.max(F.when(holds[i], F.col("x"))).alias(alias) for i, alias in picks.items()], F.lit(1).alias("_all"))
    row = summary.join(picked, "_all")
    quantiles = [_lerp(F.col(picks[b]), F.col(picks[a]), t).alias(name) for name, b, a, t in plans]
    keep = [F.col(name) for name in (extra or {})]
    return row.select(*keep, *quantiles)


def mean_median(values: DataFrame, col: str) -> DataFrame:
    """(n, mean, median) of a numeric column, nulls ignored; null mean and median when empty."""
    x = F.col("x")
    return order_statistics(values, col, {"median": 0.5}, {"n": F.count(x), "mean": F.avg(x)}).select("n", "mean", "median")


def describe(values: DataFrame, col: str) -> DataFrame:
    """(count, mean, std, min, q25, q50, q75, max); std is the sample deviation."""
    x = F.col("x")
    extra = {"count": F.count(x), "mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)}
    stats = order_statistics(values, col, {"q25": 0.25, "q50": 0.5, "q75": 0.75}, extra)
    return stats.select(
        F.col("count").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )
