"""Order-dependent building blocks that stay distributed.

* ``first_per_key``: first row per key by an explicit order.  Spark plans a
  partial per-partition limit before the shuffle (``WindowGroupLimit``), so a
  key holding a large share of the rows is reduced map-side.
* ``ranked_top``: a global top-k with ``rank`` 1..k (``TakeOrderedAndProject``).
* ``with_dense_index``: a dense 0-based number in a global order without a
  single-partition window: range-sort, checkpoint, count rows per partition,
  and add each partition's offset (one row per partition, broadcast).
* ``by_repetition``, ``with_id_in``: find repeated or unwanted ids from the id column alone, so that wide rows
  needn't be sorted or shuffled.
* ``bounded_broadcast``: broadcast a side only after checking its row count.
* ``computed_once``: columns that later steps use without computing them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Ids that are sent to every executor at most: some 100 MB.
MAX_IDS = 2_000_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the first row of each key by ``order`` (ties must be broken by the caller)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rn", F.row_number().over(w)).where(F.col("_first_rn") == 1).drop("_first_rn")


def by_repetition(df: DataFrame, key: str, max_ids: int = MAX_IDS) -> tuple[DataFrame, DataFrame]:
    """The rows that share their key with another row, and the rest; null counts as a key.

    Only the keys are counted and shuffled.  If more than ``max_ids`` of them repeat, all rows are in the first part.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).count().where("count > 1").select("_repeated")
    if repeated.limit(max_ids + 1).count() > max_ids:
        return df, df.where(F.lit(False))
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(F.broadcast(repeated), same, "left_semi"), df.join(F.broadcast(repeated), same, "left_anti")


def first_of_repeated(df: DataFrame, key: str, order: Sequence[ColumnOrName], max_ids: int = MAX_IDS) -> DataFrame:
    """``first_per_key`` for wide rows, few of which share a key: only those are sorted and shuffled."""
    shared, alone = by_repetition(df, key, max_ids)
    return first_per_key(shared, [key], order).unionByName(alone)


def with_id_in(df: DataFrame, ids: DataFrame, key: str, max_ids: int = MAX_IDS) -> DataFrame:
    """The rows whose ``key`` is in ``ids``, for wide rows, most of which stay: those to leave out are found first."""
    others = df.select(key).where(F.col(key).isNotNull()).distinct().join(ids.select(key), key, "left_anti")
    if others.limit(max_ids + 1).count() > max_ids:
        return df.join(ids.select(key), key, "left_semi")
    return df.where(F.col(key).isNotNull()).join(F.broadcast(others), key, "left_anti")


def ranked_top(df: DataFrame, k: int, order: Sequence[ColumnOrName], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k; the window runs on at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_dense_index(df: DataFrame, order: Sequence[ColumnOrName], name: str = "seq") -> DataFrame:
    """Add a dense 0-based number following ``order`` (which must be a total order).

    The sorted rows are checkpointed to the session's checkpoint folder so that
    partition numbers and in-partition positions are stable between counting
    and numbering.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # one row per partition of the sorted data: bounded by the partition count
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + local).cast("bigint"))
    return numbered.drop("_part", "_mono", "_offset")


def with_rows_before(df: DataFrame, order: Sequence[ColumnOrName], count_col: str, name: str) -> DataFrame:
    """Add the sum of ``count_col`` over all rows that come earlier by ``order`` (a total order).

    Rows are range-sorted and checkpointed; running sums within a partition
    start from the totals of the partitions before it.
    """
    tagged = df.orderBy(*order).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy("_part").agg(F.sum(count_col).alias("_total"))
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    running = F.sum(count_col).over(Window.partitionBy("_part").orderBy(*order))
    # one row per partition of the sorted data: bounded by the partition count
    placed = tagged.withColumn("_running", running).join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, F.col("_offset") + F.col("_running") - F.col(count_col)).drop("_part", "_running", "_offset")


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a reference table if it has at most ``max_rows`` rows, else leave it to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed here and not again in each later expression that uses it.

    The optimiser copies cheap-looking expressions into all their users, which parses a JSON text once for each field
    read from it; it doesn't look through a generator.
    """
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("_row")).select("_row.*")
