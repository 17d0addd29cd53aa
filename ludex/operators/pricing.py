"""Prices: conversion to US cents, dollars, revenue and the wide per-game table.

Rates are US dollars per unit of a currency, exact decimals.  A price is
converted when its currency has a rate (exact, case-sensitive match) and it is
positive; the converted price is in US cents with currency ``USD``, so a
second application changes nothing.  Every other price, null included, is
left as it is.  ``price_usd`` is ``price_final / 100`` for every row,
converted or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.ordering import bounded_broadcast

OVERALL_COLUMNS = [
    "steam_appid", "name", "release_date", "coming_soon", "is_free", "currency", "price_final",
    "owners", "positive", "negative", "positive_ratio", "price_usd", "revenue",
]


def _with_rate(prices: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    small = bounded_broadcast(rates.select(F.col("currency").alias("_rate_currency"), F.col("rate").alias("_rate")))
    return prices.join(small, prices[currency] == small["_rate_currency"], "left").drop("_rate_currency")


def converted_price(cents, rate, rounding: str = "exact"):
    """Price in US cents: exact decimal product rounded half away from zero, or the truncating form."""
    if rounding == "exact":
        return F.round(cents.cast("decimal(19,0)") * rate, 0).cast("bigint")
    if rounding == "truncate":
        return (F.round(cents.cast("double") / F.lit(100.0) * rate.cast("double"), 2) * F.lit(100.0)).cast("bigint")
    raise ValueError("rounding must be 'exact' or 'truncate'")


def convert_to_usd(prices: DataFrame, rates: DataFrame, rounding: str = "exact", currency: str = "currency",
                   price: str = "price_final") -> DataFrame:
    """Rewrite positive prices in currencies with a rate as US cents; all other rows unchanged."""
    joined = _with_rate(prices, rates, currency)
    convert = F.col("_rate").isNotNull() & F.coalesce(F.col(price) > 0, F.lit(False))
    out = joined.withColumn(price, F.when(convert, converted_price(F.col(price), F.col("_rate"), rounding)).otherwise(F.col(price)))
    out = out.withColumn(currency, F.when(convert, F.lit("USD")).otherwise(F.col(currency)))
    return out.drop("_rate").select(*prices.columns)


def conversion_outcomes(pricing: DataFrame, rates: DataFrame) -> DataFrame:
    """(currency, outcome, count) over non-null prices: already_usd, converted, non_positive or no_rate."""
    rows = _with_rate(pricing.where(F.col("final_price").isNotNull()), rates, "currency")
    outcome = (
        F.when(F.col("currency") == "USD", F.lit("already_usd"))
        .when(F.col("_rate").isNotNull() & (F.col("final_price") > 0), F.lit("converted"))
        .when(F.col("final_price") <= 0, F.lit("non_positive"))
        .otherwise(F.lit("no_rate"))
    )
    return rows.groupBy("currency", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("count"))


def with_price_usd(df: DataFrame, price: str = "price_final") -> DataFrame:
    """``price_usd = price_final / 100`` for every row."""
    return df.withColumn("price_usd", F.col(price).cast("double") / F.lit(100.0))


def with_revenue(df: DataFrame) -> DataFrame:
    """``revenue = price_usd * owners``; null when either is null."""
    return df.withColumn("revenue", F.col("price_usd") * F.col("owners").cast("double"))


def build_overall(games: DataFrame, rates: DataFrame, stats_summary: DataFrame, rounding: str = "exact") -> DataFrame:
    """One wide row per game from one projection of the games, the rates and one statistics join.

    ``games`` carries the overall-information and pricing columns (steam_appid,
    name, release_date, coming_soon, is_free, currency, final_price);
    ``stats_summary`` carries (steam_appid, owners, positive, negative,
    positive_ratio), one row per game.
    """
    priced = games.withColumnRenamed("final_price", "price_final")
    converted = convert_to_usd(priced, rates, rounding)
    wide = converted.join(stats_summary, "steam_appid", "left")
    return with_revenue(with_price_usd(wide)).select(*OVERALL_COLUMNS)
