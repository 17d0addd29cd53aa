"""File sources and sinks: headed CSV ledgers, JSON document files, chunked loads.

All writers take the target path as an argument and never remove anything
else.  CSV is written so that a round trip is exact: quotes escaped by
doubling, no trimming of leading or trailing spaces, and ``\\N`` for null so
that ``''`` stays an empty string.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


# JSON documents keep microsecond timestamps (Spark's default writes milliseconds).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the path's file system."""
    return _exists(spark, path)


def _empty(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_csv_table(spark: SparkSession, path: str, schema: str | StructType, missing_ok: bool = False) -> DataFrame:
    """Read a headed CSV table with a declared schema; an absent table reads as empty."""
    if missing_ok and not _exists(spark, path):
        return _empty(spark, schema)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV table (no index column)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def append_ledger(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a ledger, creating it when absent; no deduplication."""
    writer = rows.write.mode("append")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_json_documents(
    spark: SparkSession, path: str, schema: str | StructType, missing_ok: bool = False, lines: bool = True
) -> DataFrame:
    """Read a document file (JSON Lines, or one JSON array per file with ``lines=False``).

    A corrupt file fails the read instead of turning into null rows.
    """
    if missing_ok and not _exists(spark, path):
        return _empty(spark, schema)
    reader = spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST")
    return reader.option("multiLine", str(not lines).lower()).json(path)


def write_json_documents(df: DataFrame, path: str, compression: str = "none", max_rows: int = 0) -> None:
    """Overwrite a JSON Lines document file; non-ASCII text is written unescaped.

    A compressed part is read by one task, so ``max_rows`` should limit its documents (0: no limit).
    """
    writer = df.write.mode("overwrite").options(**JSON_OPTIONS).option("maxRecordsPerFile", max_rows)
    writer.option("compression", compression).json(path)


#: Stored documents take about a third less room than with Parquet's default.
TABLE_COMPRESSION = "zstd"

#: Document texts take about a quarter of the room; readers know the codec by the name of the file.
TEXT_COMPRESSION = "gzip"

#: Chunk files that share a folder.
CHUNKS_IN_FOLDER = 1000


def write_json_chunks(df: DataFrame, path: str, seq_col: str = "ingest_seq", size: int = 1000, compression: str = "none") -> None:
    """Write documents as JSON-array files of ``size`` consecutive documents each.

    ``seq_col`` must be a dense 0-based number; chunk ``c`` holds numbers
    ``c*size .. c*size+size-1`` and is one file.  A folder ``chunks=<first>``
    holds up to a thousand files, so few folders are listed to read them.  A
    chunk is at most ``size`` documents, so gathering one chunk into one task is bounded.
    """
    doc = F.to_json(F.struct(*df.columns), JSON_OPTIONS)
    chunks = (
        df.withColumn("_chunk", F.floor(F.col(seq_col) / F.lit(size)).cast("bigint"))
        .groupBy("_chunk")
        .agg(F.array_sort(F.collect_list(F.struct(F.col(seq_col).alias("seq"), doc.alias("doc")))).alias("docs"))
        .select(
            F.format_string("%09d", F.floor(F.col("_chunk") / CHUNKS_IN_FOLDER) * CHUNKS_IN_FOLDER).alias("chunks"),
            F.concat(F.lit("["), F.array_join(F.transform("docs", lambda d: d["doc"]), ","), F.lit("]")).alias("value"),
        )
    )
    writer = chunks.write.mode("overwrite").option("maxRecordsPerFile", 1).option("compression", compression)
    writer.partitionBy("chunks").text(path)


def load_collection(spark: SparkSession, chunk_dir: str, schema: str | StructType, collection_path: str) -> DataFrame:
    """Append every chunk file under ``chunk_dir`` to one collection table, keeping duplicates."""
    docs = read_json_documents(spark, os.path.join(chunk_dir, "chunks=*"), schema, lines=False)
    docs.write.mode("append").option("compression", TABLE_COMPRESSION).parquet(collection_path)
    return spark.read.parquet(collection_path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored table so that reruns give the same table; returns it read back."""
    df.write.mode("overwrite").option("compression", TABLE_COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


WRITE_PARALLELISM = 4


def run_concurrently(work: dict[str, Callable[[], object]], parallel: int = WRITE_PARALLELISM) -> dict[str, object]:
    """Run independent write jobs with up to ``parallel`` submitted at once; results by name.

    Each job is its own Spark job; submitting several lets small writes share
    the executors instead of queueing one after another.  The first failure is
    raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        return {name: f.result() for name, f in futures.items()}


def replace_tables(tables: dict[str, DataFrame], folder: str, parallel: int = WRITE_PARALLELISM) -> dict[str, DataFrame]:
    """``replace_table`` for each named table under ``folder``, writes submitted concurrently."""
    work = {name: (lambda df=df, name=name: replace_table(df, os.path.join(folder, name))) for name, df in tables.items()}
    return run_concurrently(work, parallel)


def export_clean_tables(tables: dict[str, DataFrame], folder: str, parallel: int = WRITE_PARALLELISM) -> dict[str, str]:
    """Export each table as headed CSV named ``<name>_cleaned`` under ``folder``."""
    paths = {name: os.path.join(folder, f"{name}_cleaned") for name in tables}
    run_concurrently({name: (lambda df=df, name=name: write_csv_table(df, paths[name])) for name, df in tables.items()}, parallel)
    return paths


def read_grouped_document_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Documents of files that each hold one JSON object whose member values are lists of documents.

    Each file is read whole (it is a single JSON value); its lists are
    concatenated in member order and every document is parsed with ``schema``.
    Columns: source, position, then the schema's fields.
    """
    from ludex.operators.documents import flatten_grouped_documents

    files = spark.read.option("wholetext", "true").text(path).select("value", F.col("_metadata.file_path").alias("source"))
    docs = flatten_grouped_documents(files)
    return docs.select("source", "position", F.from_json("document", schema, JSON_OPTIONS).alias("_d")).select(
        "source", "position", "_d.*"
    )
