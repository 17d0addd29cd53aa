"""Search of game descriptions: an inverted index of their words, ranked by how telling and how frequent they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.ordering import bounded_broadcast

WORD = r"[\p{L}\p{Nd}]+"
_MARKUP = r"<[^>]*>"

#: How soon repeats of a word stop counting, and how much of that depends on the text's length.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words_of(text: Column | str) -> Column:
    """The runs of letters and decimal digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.lower(w))


def search_texts(texts: DataFrame, searches: DataFrame, key: str, text: str, search: str, k: int = 10) -> DataFrame:
    """(``search``, rank, ``key``, score): the ``k`` best texts for the distinct words of each search.

    A word's weight falls with the share of texts that have it; its count in a text adds ever less, and less in longer
    texts.  Scores are rounded to six decimals, ties go to the smallest key, and texts without any of the words have no
    row.  Markup ``<...>`` is no part of a text.
    """
    wanted = bounded_broadcast(
        searches.select(search).where(F.col(search).isNotNull()).distinct()
        .select(search, F.explode(F.array_distinct(words_of(search))).alias("word"))
    )
    spoken = texts.select(key, words_of(F.regexp_replace(text, _MARKUP, " ")).alias("words"))
    total = spoken.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("words")).alias("length")).first()
    length = F.size("words") / F.lit(total["length"] or 1.0)
    found = spoken.select(key, length.alias("length"), F.explode("words").alias("word")).join(
        wanted.select("word").distinct(), "word", "left_semi")
    index = found.groupBy("word", key).agg(F.first("length").alias("length"), F.count(F.lit(1)).alias("times"))
    holders = index.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weight = F.log(1 + (F.lit(total["texts"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length"))
    part = weight * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    scored = index.join(holders, "word").select("word", key, part.alias("part")).join(wanted, "word")
    sums = scored.groupBy(search, key).agg(F.round(F.sum("part"), 6).alias("score")).where("score > 0")
    best_first = Window.partitionBy(search).orderBy(F.desc("score"), key)
    return sums.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(search, "rank", key, "score")
