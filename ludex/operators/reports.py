"""Tag table and catalogue rankings.

Rankings sort with nulls last and break ties by id, tag or word ascending, so
every top-k is deterministic.  Ranks run 1..k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.ordering import ranked_top


def build_tags(stats: DataFrame) -> DataFrame:
    """(steam_appid, tag, votes) per statistics row and tag; empty or null tags give one null row."""
    return stats.select("steam_appid", F.explode_outer("tags").alias("tag", "votes"))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls) for every column, from one aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return agg.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, nulls)")


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Rows per non-null tag (exact, case-sensitive); votes are ignored."""
    return tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


def top_tags(freq: DataFrame, k: int = 25) -> DataFrame:
    """Most frequent tags: count descending, then tag ascending."""
    return ranked_top(freq, k, [F.col("count").desc(), F.col("tag").asc()]).select("rank", "tag", "count")


def rarest_tags(freq: DataFrame, k: int = 25) -> DataFrame:
    """Least frequent tags: count ascending, then tag descending; rank 1 is the rarest."""
    return ranked_top(freq, k, [F.col("count").asc(), F.col("tag").desc()]).select("rank", "tag", "count")


def top_revenue(overall: DataFrame, k: int = 50) -> DataFrame:
    """Highest estimated revenue, reported in millions of dollars."""
    order = [F.col("revenue").desc_nulls_last(), F.col("steam_appid").asc()]
    top = ranked_top(overall, k, order)
    return top.select("rank", "steam_appid", "name", "owners", "price_usd", (F.col("revenue") / F.lit(1e6)).alias("revenue_musd"))


def most_expensive(overall: DataFrame, k: int = 10) -> DataFrame:
    """Highest price in dollars with no filter."""
    order = [F.col("price_usd").desc_nulls_last(), F.col("steam_appid").asc()]
    return ranked_top(overall, k, order).select("rank", "steam_appid", "name", "price_usd")


def highest_rated(overall: DataFrame, k: int = 25, min_positive: int = 3000) -> DataFrame:
    """Best positive ratio among games with strictly more than ``min_positive`` positive reviews."""
    rows = overall.where(F.col("positive") > min_positive)
    order = [F.col("positive_ratio").desc_nulls_last(), F.col("steam_appid").asc()]
    return ranked_top(rows, k, order).select("rank", "steam_appid", "name", "positive", "negative", "positive_ratio")


def most_loved(overall: DataFrame, k: int = 25) -> DataFrame:
    """Most positive reviews among games with at least one negative review."""
    rows = overall.where(F.col("negative") > 0)
    order = [F.col("positive").desc_nulls_last(), F.col("steam_appid").asc()]
    return ranked_top(rows, k, order).select("rank", "steam_appid", "name", "positive", "negative", "positive_ratio")


def paid_games(overall: DataFrame, max_price: float) -> DataFrame:
    """(steam_appid, price_usd) of non-free games priced above 0 and at most ``max_price``."""
    cond = (F.col("is_free") == F.lit(False)) & (F.col("price_usd") > 0) & (F.col("price_usd") <= F.lit(float(max_price)))
    return overall.where(cond).select("steam_appid", "price_usd")


def rated_pct() -> Column:
    """Share of positive reviews in percent; null unless the game has a negative review and a known ratio."""
    return F.when(F.col("negative") > 0, F.col("positive_ratio") * F.lit(100.0))


def rated_games(overall: DataFrame) -> DataFrame:
    """Games with a negative review and a known ratio, with ``positive_pct = positive_ratio * 100``."""
    rows = overall.where((F.col("negative") > 0) & F.col("positive_ratio").isNotNull())
    return rows.select("steam_appid", "name", "positive", "negative", rated_pct().alias("positive_pct"))


def non_free_prices(overall: DataFrame) -> DataFrame:
    """Prices of all non-free games with a known price (zero and very high prices included)."""
    return overall.where((F.col("is_free") == F.lit(False)) & F.col("price_usd").isNotNull()).select("steam_appid", "price_usd")
