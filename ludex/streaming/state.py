"""Tables that a stream grows by one piece with every micro-batch, kept in few pieces.

A batch writes its rows as ``run=<batch>``, with overwrite, so a replayed batch changes nothing.  Once ``max_runs``
pieces have gathered, the next batch first merges everything before it into a snapshot, ``before=<batch>``.  A snapshot
counts from the moment its write has finished: until then readers use its parts, afterwards only itself.  The parts
stay until the next merge, for readers that had already started, and go then.  A stop at any point leaves either the
parts or the snapshot in use.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludex.plans.jobs import committed_pieces, read_runs, write_run, write_snapshot

MAX_RUNS = 20


class GrowingTable:
    """One such table below ``folder``.

    ``merge`` may reduce the rows of many batches to fewer that mean the same.  Only pieces that this object wrote are
    ever removed; those of an earlier, stopped run are left, unread.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, max_runs: int = MAX_RUNS,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark, self.folder, self.schema, self.max_runs, self.merge = spark, folder, schema, max_runs, merge
        self._written: set[str] = set()
        self._merged: list[str] = []

    def begin(self, rows: DataFrame) -> None:
        """Start with these rows, unless the table exists already."""
        if not committed_pieces(self.spark, self.folder):
            write_snapshot(rows, self.folder, 0)
            self._written.add("before=0")

    def rows(self) -> DataFrame:
        """All rows."""
        return read_runs(self.spark, self.folder, self.schema)

    def before(self, batch: int) -> DataFrame:
        """All rows of earlier batches."""
        return read_runs(self.spark, self.folder, self.schema, batch)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write the rows of a batch, replacing those of an earlier attempt; returns them read back.

        Earlier batches are merged first if they lie in ``max_runs`` pieces or more.
        """
        if len(committed_pieces(self.spark, self.folder, batch)) >= self.max_runs:
            self.compact(batch)
        write_run(rows, self.folder, batch)
        self._written.add(f"run={batch}")
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.folder, f"run={batch}"))

    def compact(self, below: int) -> None:
        """Merge all batches below ``below`` into one piece and remove what the merge before this one replaced."""
        parts = committed_pieces(self.spark, self.folder, below)
        if parts == [f"before={below}"]:
            return
        write_snapshot(self.merge(read_runs(self.spark, self.folder, self.schema, below)), self.folder, below)
        self._written.add(f"before={below}")
        for part in self._merged:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, part))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(part)
        self._merged = [part for part in parts if part in self._written]
