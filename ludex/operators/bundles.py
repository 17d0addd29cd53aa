"""Frequent combinations of tags (frequent-pattern growth) and how much more often than chance they occur."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_bundles(tags: DataFrame, min_share: float = 0.01, min_games: int = 2) -> DataFrame:
    """(tags, games, support, lift) of every set of two or more tags that enough games carry together.

    ``tags`` holds a row per game and tag; null tags and repeats don't count.  Support is the share of games with a
    tag that carry the whole set, lift its ratio to the product of the shares of the single tags.
    """
    baskets = tags.where("tag is not null").groupBy("steam_appid").agg(F.collect_set("tag").alias("tags")).cache()
    games = baskets.count()
    if games == 0:
        return tags.sparkSession.createDataFrame([], "tags array<string>, games bigint, support double, lift double")
    # half a game less, so that rounding can't raise the limit
    least = max(min_games, math.ceil(round(min_share * games, 6)))
    frequent = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / games).fit(baskets).freqItemsets.where(F.col("freq") >= least).cache()
    # at most one tag for each minimal share of all pairs of a game and a tag: few, however many games there are
    single = frequent.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("tag"), (F.col("freq") / games).alias("share"))
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("games"))
    chance = sets.select("tags", "games", F.explode("tags").alias("tag")).join(single, "tag").groupBy("tags", "games").agg(
        F.product("share").alias("chance"))
    support = F.col("games") / games
    return chance.select("tags", "games", support.alias("support"), (support / F.col("chance")).alias("lift"))
