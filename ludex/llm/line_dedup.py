"""Drop lines that many documents repeat, against a store of all lines seen so far.

The store keeps runs: tables of line hashes, sorted and dealt into the same buckets. Each batch of documents adds a
small run; when `fan_in` runs of one size have gathered, they are merged into one of the next level. So the store has
few runs however many batches came, and batches and merges join it bucket by bucket, without moving it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.config import new_run_dir
from ludex.llm.frames import map_texts

#: A line counts from this many characters on, and goes if at least so many documents hold it.
LEAST_CHARACTERS = 20
LEAST_HOLDERS = 3

#: A line is hot if it makes up more than this share of all lines; so there are fewer hot lines than its inverse.
HOT_SHARE = 0.001

_BLANKS = b" \t\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class LineRuns:
    """Levelled runs of lines below `folder`: for each line its number of holders and the newest of them.

    A run's folder is named for the first and last batch that it covers and its number of buckets, which is that of
    the session's shuffle partitions. A merged run takes the place of its parts once it is complete, so a stop at any
    moment leaves a usable store.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in

    def covered(self) -> list[tuple[int, int, int]]:
        """First and last batch and buckets of each run in use, in order."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return []
        found = [s.getPath() for s in files.listStatus(path)]
        whole = [p.getName() for p in found if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        runs: list[tuple[int, int, int]] = []
        for run in sorted((tuple(map(int, name.split("-"))) for name in whole), key=lambda r: (r[0], -r[1])):
            if not runs or run[0] > runs[-1][1]:
                runs.append(run)
        return runs

    def _table(self, first: int, last: int, buckets: int) -> str:
        path = os.path.join(self.folder, f"{first}-{last}-{buckets}")
        name = "line_run_" + hashlib.md5(path.encode()).hexdigest()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (hash BINARY, holders BIGINT, newest BIGINT) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        return name

    def _merged(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        tables = [self.spark.table(self._table(*r)) for r in runs]
        return reduce(DataFrame.union, tables).groupBy("hash").agg(F.sum("holders").alias("holders"), F.max("newest").alias("newest"))

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one more batch of documents (see `lines_of`), then merge runs of equal size."""
        runs = self.covered()
        number = runs[-1][1] + 1 if runs else 0
        counted = lines.where("first").groupBy("hash").agg(F.count("*").alias("holders"), F.max("doc_id").alias("newest"))
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # counting deals the lines by hash into as many partitions, so one task writes all of a bucket
        counted.write.insertInto(self._table(number, number, buckets), overwrite=True)
        runs.append((number, number, buckets))
        while len(last := runs[-self.fan_in :]) == self.fan_in and len({r[1] - r[0] for r in last}) == 1:
            whole = (last[0][0], last[-1][1], buckets)
            self._merged(last).write.insertInto(self._table(*whole), overwrite=True)
            runs[-self.fan_in :] = [whole]

    def unrepeated(self, lines: DataFrame, least_holders: int = LEAST_HOLDERS) -> DataFrame:
        """Those of `lines` that fewer than `least_holders` documents hold, or no newer document than their own.

        Lines that a large share of all documents hold are few, and are taken out first, without a shuffle.
        """
        runs = self.covered()
        if not runs:
            return lines
        known = self._merged(runs)
        total = known.agg(F.sum("holders")).first()[0] or 0
        repeated = known.where(F.col("holders") >= least_holders)
        hot = F.col("holders") > HOT_SHARE * total
        older = lambda seen: (lines["hash"] == seen["hash"]) & ~lines["doc_id"].eqNullSafe(seen["newest"])
        common, rest = F.broadcast(repeated.where(hot)), repeated.where(~hot)
        return lines.join(common, older(common), "left_anti").join(rest, older(rest), "left_anti")


def lines_of(documents: DataFrame, text_column: str = "text", least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Every line of every document: doc_id, copy, line (from 0), hash and first.

    `hash` has 128 bits of the line without blanks at its ends and with A-Z in lower case, and is null for shorter
    lines. `first` marks the first of equal lines in a document; `copy` tells texts of one id apart.
    """
    schema = "doc_id bigint, copy bigint, line int, hash binary, first boolean"
    kinds = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("line", pa.int32()), ("hash", pa.binary()), ("first", pa.bool_())])

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, texts = batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            rows: list[tuple] = []
            for doc_id, copy, text in zip(ids, copies, texts, strict=True):
                seen: set[bytes] = set()
                for number, line in enumerate(text.translate(_LOWER).split(b"\n")):
                    line = line.strip(_BLANKS)
                    if len(line) < least_characters or len(line) < 4 * least_characters and len(line.decode()) < least_characters:
                        rows.append((doc_id, copy, number, None, False))
                        continue
                    digest = xxhash.xxh3_128_digest(line)
                    rows.append((doc_id, copy, number, digest, digest not in seen))
                    seen.add(digest)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    text = F.coalesce(text_column, F.lit(""))
    return map_texts(documents.select("doc_id", _copy(text_column).alias("copy"), text.alias("text")), hash_lines, schema)


def _copy(text_column: str):
    return F.xxhash64(F.coalesce(text_column, F.lit("")))


def drop_repeated_lines(
    documents: DataFrame, folder: str | None = None, batches: int = 5, text_column: str = "text", least_holders: int = LEAST_HOLDERS,
    least_characters: int = LEAST_CHARACTERS,
) -> DataFrame:
    """Drop every line that `least_holders` documents or more hold, except in the one with the largest doc_id.

    Lines are equal if they differ only in blanks at their ends and in the case of A-Z; shorter ones than
    `least_characters` stay. `documents` joins the lines already in `folder` (a new one by default) in `batches`
    batches, then all are cleaned. Adds n_lines, the lines before, and n_dropped; other columns stay, but earlier ones
    of these names go. Every row counts as a document, also with an id that another row or none has; a null text is
    one empty line.
    """
    spark = documents.sparkSession
    work = new_run_dir(spark, "lines")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    path = os.path.join(work, "lines")
    lines_of(documents, text_column, least_characters).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    schema = "doc_id bigint, copy bigint, line int, hash binary, first boolean, batch int"
    lines = spark.read.schema(schema).parquet(path)
    runs = LineRuns(spark, folder or os.path.join(work, "runs"))
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    kept = runs.unrepeated(lines).groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set("line")).alias("_kept"))
    kept = kept.select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_of"), "_kept")
    rows = documents.drop("n_lines", "n_dropped").withColumn("_copy", _copy(text_column))
    joined = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_doc"]) & (F.col("_copy") == F.col("_of")), "left")
    joined = joined.withColumn("_lines", F.split(F.coalesce(text_column, F.lit("")), "\n", -1)).withColumn("n_lines", F.size("_lines").cast("long"))
    left = F.coalesce("_kept", F.array().cast("array<int>"))
    joined = joined.withColumn("n_dropped", F.col("n_lines") - F.size(left))
    text = F.when(F.col("n_dropped") > 0, F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")).otherwise(F.coalesce(text_column, F.lit("")))
    return joined.withColumn(text_column, text).select(*rows.drop("_copy").columns, "n_lines", "n_dropped")
