"""Word counts over titles and tags.

Two tokenisers, as the reports need them:

* ``title_word_counts`` splits names on Unicode white space and keeps case
  and punctuation (``Game`` and ``game`` differ, ``Game:`` keeps its colon).
* ``cloud_weights`` uses word-cloud tokens (see ``functions.text.cloud_tokens``),
  lower-cased, merges a plural into its singular when the singular occurs,
  and scales the top terms to the most frequent one; ``phrases`` pairs the
  same tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.text import cloud_tokens, split_ws
from ludex.operators.ordering import ranked_top

# Title words always left out of title word counts (exact, case-sensitive).
TITLE_STOPWORDS = ["The", "-", "Playtest", "A", "&", "Of", ":", "Collector's", "To", "In", "Edition", "I"]

# Terms always left out of the title word cloud.
TITLE_CLOUD_STOPWORDS = ["playtest", "game"]


def title_word_counts(names: DataFrame, base_stopwords: Iterable[str] = (), col: str = "name") -> DataFrame:
    """(word, count) of white-space tokens of non-null names, minus stop words."""
    stop = list(dict.fromkeys(list(base_stopwords) + TITLE_STOPWORDS))
    words = names.where(F.col(col).isNotNull()).select(F.explode(split_ws(col)).alias("word"))
    return words.where(~F.col("word").isin(stop)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 25) -> DataFrame:
    """Most frequent words: count descending, then word ascending."""
    return ranked_top(counts, k, [F.col("count").desc(), F.col("word").asc()]).select("rank", "word", "count")


def _merge_plurals(counts: DataFrame) -> DataFrame:
    """(term, forms, count) of counted terms, a plural merged into its singular where that occurs."""
    # A plural and its singular share one key; a key group holds at most those two terms.
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss")
    keyed = counts.withColumn("_key", F.when(plural, F.expr("substring(term, 1, length(term) - 1)")).otherwise(F.col("term")))
    groups = keyed.groupBy("_key").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.max(F.col("term") == F.col("_key")).alias("_has_singular"),
        F.collect_list("term").alias("forms"),
    )
    # with the singular present both terms count as it; otherwise the group is the plural alone
    term = F.when(F.col("_has_singular"), F.col("_key")).otherwise(F.col("forms")[0])
    return groups.select(term.alias("term"), "forms", "count")


def cloud_weights(texts: DataFrame, col: str, stopwords: Iterable[str] = (), max_terms: int = 200) -> DataFrame:
    """(term, count, weight) for the ``max_terms`` most frequent cloud terms; weight = count / top count."""
    tokens = texts.where(F.col(col).isNotNull()).select(F.explode(cloud_tokens(col)).alias("term"))
    counts = tokens.where(~_stopped("term", stopwords)).groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    top = ranked_top(_merge_plurals(counts), max_terms, [F.col("count").desc(), F.col("term").asc()])
    # the window runs over at most max_terms rows
    best = F.max("count").over(Window.partitionBy())
    return top.select("term", "count", (F.col("count").cast("double") / best.cast("double")).alias("weight"))


def _stopped(col: str, stopwords: Iterable[str]) -> Column:
    stop = sorted({s.lower() for s in stopwords})
    return F.col(col).isin(stop) if stop else F.lit(False)


def _log_likelihood(k: Column, m: Column, x: Column) -> Column:
    floor = F.lit(1e-10)
    return k * F.ln(F.greatest(x, floor)) + (m - k) * F.ln(F.greatest(1 - x, floor))


def phrases(texts: DataFrame, col: str, stopwords: Iterable[str] = (), min_score: float = 30) -> DataFrame:
    """(phrase, count, score) of two neighbouring cloud terms that meet more often than chance.

    The score is the log-likelihood ratio of the second word following the
    first against it occurring anywhere.  Stop words part their neighbours.
    """
    words = texts.where(F.col(col).isNotNull()).select(cloud_tokens(col).alias("first"))
    tokens = words.select(F.explode("first").alias("term")).where(~_stopped("term", stopwords))
    merged = _merge_plurals(tokens.groupBy("term").agg(F.count(F.lit(1)).alias("count")))
    forms = merged.select("term", "count", F.explode("forms").alias("form"))

    following = words.withColumn("second", F.slice("first", F.lit(2), F.size("first")))
    pairs = following.select(F.inline(F.arrays_zip("first", "second"))).where(F.col("second").isNotNull())
    pairs = pairs.where(~_stopped("first", stopwords) & ~_stopped("second", stopwords))
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("c"))
    for side, total in (("first", "a"), ("second", "b")):
        named = forms.select(F.col("form").alias(side), F.col("term").alias("_term"), F.col("count").alias(total))
        counts = counts.join(named, side).drop(side).withColumnRenamed("_term", side)
    counts = counts.groupBy("first", "second", "a", "b").agg(F.sum("c").alias("c"))

    size = merged.agg(F.sum("count").alias("n"), F.lit(1).alias("_all"))
    a, b, c, n = (F.col(x).cast("double") for x in "abcn")
    p, q, r = b / n, c / a, F.try_divide(b - c, n - a)
    linked = _log_likelihood(c, a, q) + _log_likelihood(b - c, n - a, r)
    by_chance = _log_likelihood(c, a, p) + _log_likelihood(b - c, n - a, p)
    scored = counts.withColumn("_all", F.lit(1)).join(F.broadcast(size), "_all").select(
        F.concat_ws(" ", "first", "second").alias("phrase"),
        F.col("c").alias("count"),
        F.when((a == n) | (b == n), 0.0).otherwise(2 * (linked - by_chance)).alias("score"),
    )
    return scored.where(F.col("score") > min_score)
