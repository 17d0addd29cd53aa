"""The nearest valid name for every unknown one, through an index of their letter groups.

Two names at an edit distance of k share all groups of three letters that none of the k edits touch, and each edit
touches three at most.  With two blanks around, a name of n letters has n + 2 groups; so names further apart in their
groups than that can't be near enough, and only the others are measured.  A repeated group counts as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.ordering import bounded_broadcast

GROUP = 3


def _folded(name: str) -> Column:
    """The name with A to Z in lower case, and no other letters changed."""
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _letter_groups(names: DataFrame) -> DataFrame:
    """One row per name and group of three letters, with how many equal groups came before it in the name."""
    edge = F.lit("\x00" * (GROUP - 1))
    padded = names.withColumn("_padded", F.concat(edge, "folded", edge))
    groups = padded.withColumn("group", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("folded") + GROUP - 1), lambda i: F.substr("_padded", i, F.lit(GROUP)))))
    counted = groups.groupBy(*names.columns, "group").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    return counted.select(*names.columns, "group", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy"))


def nearest_names(unknown: DataFrame, valid: DataFrame, name: str = "name", valid_name: str = "language") -> DataFrame:
    """Each row of ``unknown`` (distinct names) with ``suggestion`` and ``distance``.

    The suggestion is the valid name that the fewest inserted, deleted and replaced characters turn the unknown one
    into, ties by code point order; letters A to Z match in either case.  Both columns are null if that takes edits of
    more than a third of the name's characters.
    """
    asked = unknown.select(F.col(name).alias("name"), _folded(name).alias("folded")).where("name is not null")
    known = valid.select(F.col(valid_name).alias("suggestion"), _folded(valid_name).alias("folded")).where("suggestion is not null").distinct()
    index = bounded_broadcast(_letter_groups(known).withColumnRenamed("folded", "_valid"))
    length, other = F.length("folded"), F.length("_valid")
    most = F.floor(length / 3)
    shared = _letter_groups(asked).join(index, ["group", "copy"]).where(F.abs(length - other) <= most).groupBy(
        "name", "folded", "suggestion", "_valid").agg(F.count(F.lit(1)).alias("_shared"))
    near = shared.where(F.col("_shared") >= F.greatest(length, other) + GROUP - 1 - GROUP * most)
    measured = near.withColumn("distance", F.levenshtein("folded", "_valid")).where(F.col("distance") <= most)
    best = measured.groupBy("name").agg(F.min(F.struct("distance", "suggestion")).alias("_best"))
    found = unknown.join(best.withColumnRenamed("name", "_name"), F.col(name) == F.col("_name"), "left")
    return found.select(*unknown.columns, F.col("_best.suggestion").alias("suggestion"), F.col("_best.distance").alias("distance"))
