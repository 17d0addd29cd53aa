"""Small helpers that the operators on training data share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.config import ensure_checkpoint_dir

#: Text that moves between Spark and Python at once; a longer row moves alone.
BATCH_BYTES = "4m"
#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 500_000


def cut(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder, so that later steps neither recompute nor lose them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_or_shuffled(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark narrow, materialised rows for a broadcast if they are few; otherwise leave the join to the planner."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """mapInArrow for rows that hold whole texts: batches are bounded in bytes, since 10,000 long texts may not fit."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)
