"""How many intervals are open at any moment.

Every interval adds one at its start and takes one away at its end.  The sums of these changes are range-sorted by
time and added up within each partition; a partition starts with the total of those before it.  So no task sees all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_intervals(intervals: DataFrame, start: str, end: str, name: str = "open") -> DataFrame:
    """The longest spans of time in which the number of open intervals stays the same: (``start``, ``end``, ``name``).

    An interval holds its start but not its end; without an end it stays open, and one that ends where it starts never
    opens.  Spans follow each other without gaps from the first start on, and the last has a null end.
    """
    usable = intervals.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(start) < F.col(end))))
    changes = usable.select(F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("by")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("by"))
    )).alias("c")).where("c.at is not null").groupBy("c.at").agg(F.sum("c.by").alias("by")).where("by != 0")
    placed = changes.orderBy("at").checkpoint(eager=True).withColumn("_part", F.spark_partition_id())

    # one row per partition of the sorted data: bounded by the partition count
    in_order = Window.orderBy("_part")
    before = F.sum("_sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    edges = placed.groupBy("_part").agg(F.sum("by").alias("_sum"), F.min("at").alias("_first")).select(
        "_part", F.coalesce(before, F.lit(0)).alias("_before"), F.lead("_first").over(in_order).alias("_next"))
    within = Window.partitionBy("_part").orderBy("at")
    spans = placed.withColumn("_running", F.sum("by").over(within)).withColumn("_until", F.lead("at").over(within))
    return spans.join(F.broadcast(edges), "_part").select(
        F.col("at").alias(start), F.coalesce("_until", "_next").alias(end), (F.col("_before") + F.col("_running")).alias(name)
    )
