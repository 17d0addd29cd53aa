"""Games with the most similar player tags (cosine similarity of their votes).

Comparing every pair of games grows with the square of the catalogue.  Instead
each game joins the groups of the sample games nearest to it and the group of
its heaviest tag, and is compared within these groups.  Groups that are too
large for one task are dealt at random into blocks: such a group is dense, so
a block of it still holds games that are nearly as similar as the best.
Catalogues of up to one block are compared completely.  Similarities are exact
for the pairs returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.ordering import bounded_broadcast

PAIRS = "steam_appid bigint, similar_appid bigint, similarity double"


def tag_vectors(tags: DataFrame) -> DataFrame:
    """(steam_appid, tags, weights) with weights of length one, heaviest first; only tags with votes count."""
    voted = tags.where(F.col("tag").isNotNull() & (F.col("votes") > 0))
    entry = F.struct(F.col("votes").cast("double").alias("votes"), "tag")
    listed = voted.groupBy("steam_appid").agg(F.sort_array(F.collect_list(entry), asc=False).alias("_v"))
    length = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda total, v: total + v["votes"] * v["votes"]))
    return listed.withColumn("_length", length).select(
        "steam_appid", F.col("_v.tag").alias("tags"), F.transform("_v", lambda v: v["votes"] / F.col("_length")).alias("weights")
    )


def _matrix(rows: pd.DataFrame, columns: pd.Index) -> np.ndarray:
    """One row per game and one column per tag; tags without a column are left out."""
    sizes = rows["tags"].str.len().to_numpy()
    at = columns.get_indexer(np.concatenate(rows["tags"].to_numpy()))
    game, known = np.repeat(np.arange(len(rows)), sizes), at >= 0
    matrix = np.zeros((len(rows), len(columns)))
    matrix[game[known], at[known]] = np.concatenate(rows["weights"].to_numpy())[known]
    return matrix


def _into_groups(vectors: DataFrame, guides: pd.DataFrame, near: int) -> DataFrame:
    """Repeat each game for its ``near`` nearest guides and for its heaviest tag, as column ``group``."""
    columns = pd.Index(np.unique(np.concatenate(guides["tags"].to_numpy())))
    directions = _matrix(guides, columns).T

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                rows = whole.iloc[start : start + 1000]
                likeness = _matrix(rows, columns) @ directions
                best = np.argsort(-likeness, axis=1, kind="stable")[:, :near]
                for place in range(best.shape[1]):
                    guide = best[:, place]
                    met = likeness[np.arange(len(rows)), guide] > 0
                    yield rows[met].assign(group=[f"near {g}" for g in guide[met]])
                yield rows.assign(group="tag " + rows["tags"].str[0])

    return vectors.mapInPandas(nearest, "steam_appid bigint, tags array<string>, weights array<double>, group string")


def _closest_in_block(k: int):
    def closest(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(rows, pd.Index(np.unique(np.concatenate(rows["tags"].to_numpy()))))
        likeness = np.minimum(vectors @ vectors.T, 1.0)
        np.fill_diagonal(likeness, 0.0)
        found = np.argsort(-likeness, axis=1, kind="stable")[:, :k]
        ids, game = rows["steam_appid"].to_numpy(), np.repeat(np.arange(len(rows)), found.shape[1])
        score = likeness[game, found.ravel()]
        pairs = pd.DataFrame({"steam_appid": ids[game], "similar_appid": ids[found.ravel()], "similarity": score})
        return pairs[pairs["similarity"] > 0]

    return closest


def similar_games(tags: DataFrame, k: int = 10, block: int = 1000, near: int = 6, max_guides: int = 2000) -> DataFrame:
    """(steam_appid, rank, similar_appid, similarity): the ``k`` games with the most similar tags.

    There is one guide for every half block of games, up to ``max_guides``,
    which bounds what the driver collects.  More ``near`` guides find more of
    the best partners and cost as many more comparisons.
    """
    vectors = tag_vectors(tags)
    games = vectors.count()
    if games <= block:
        dealt = vectors.withColumn("group", F.lit("all")).withColumn("block", F.lit(0))
    else:
        guides = vectors.orderBy(F.xxhash64("steam_appid")).limit(min(2 * games // block, max_guides)).toPandas()
        placed = _into_groups(vectors, guides, near).checkpoint()
        blocks = placed.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
        drawn = F.pmod(F.xxhash64("steam_appid", "group"), F.col("_blocks"))
        dealt = placed.join(bounded_broadcast(blocks), "group").withColumn("block", drawn).drop("_blocks")
    pairs = dealt.groupBy("group", "block").applyInPandas(_closest_in_block(k), PAIRS)
    # the same pair from two groups may differ in its last digit
    once = pairs.groupBy("steam_appid", "similar_appid").agg(F.max("similarity").alias("similarity"))
    best_first = Window.partitionBy("steam_appid").orderBy(F.col("similarity").desc(), "similar_appid")
    ranked = once.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("steam_appid", "rank", "similar_appid", "similarity")
