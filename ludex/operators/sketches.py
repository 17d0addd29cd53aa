"""Daily price sketches: small summaries that merge into approximate quantiles of any period.

A sketch keeps a sample of a day's prices that stands for all of them; merging sketches in any order keeps the error.
With ``SKETCH_SIZE`` values the share of prices below a quantile is off by about 0.3 percentage points at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import utc_day

SKETCH_SIZE = 1000
SKETCHES = "observations bigint, sketch binary, day date"
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def write_daily_sketches(prices: DataFrame, folder: str, at: str = "requested_at", price: str = "price_usd") -> None:
    """Store one summary for each day of ``prices``; summaries of other days stay as they are."""
    daily = prices.where(F.col(price).isNotNull()).groupBy(utc_day(at).alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def period_quantiles(spark: SparkSession, folder: str, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """(period, first_day, observations, one column per quantile) of each day, week, month and of all days.

    Reads the stored summaries only.  Weeks start on Monday; the period of all days starts with the first stored one.
    """
    daily = spark.read.schema(SKETCHES).parquet(folder)
    starts = {
        "day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month"), "all": F.lit(None).cast("date"),
    }
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    periods = reduce(DataFrame.unionByName, (
        daily.groupBy(start.alias("_start")).agg(F.sum("observations").alias("observations"), F.min("day").alias("_day"), merged)
        .select(F.lit(name).alias("period"), F.coalesce("_start", "_day").alias("first_day"), "observations", "sketch")
        for name, start in starts.items()
    ))
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return periods.select("period", "first_day", "observations", *values)
