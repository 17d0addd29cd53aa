"""Access to one folder of landed tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "app_envelopes",
    "detail_responses",
    "stats_responses",
    "prior_ledger",
    "currency_rates",
    "language_names",
    "language_aliases",
)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _local(folder: str) -> str | None:
    """The plain path of a local folder (no scheme or ``file:``), else None."""
    parsed = urlparse(folder)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else folder
    return None


def qualified_folder(spark: SparkSession, folder: str) -> str:
    """The folder as a fully qualified URI of its file system (local, HDFS, object store)."""
    local = _local(folder)
    if local is not None:
        return "file:" + os.path.abspath(local)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return str(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString())


def folder_fingerprint(spark: SparkSession, folder: str, names=LANDED_TABLES) -> tuple:
    """The files, their bytes and the latest modification of each landed table, to detect changed inputs.

    Files in partition subfolders count. Remote file systems sum up a folder in
    one call, which gives no times below the top; there, a file replaced by one of
    equal size goes unnoticed.
    """
    local = _local(folder)
    if local is not None:
        return tuple(_local_mark(name, os.path.join(local, f"{name}.parquet")) for name in names)
    conf = spark._jsc.hadoopConfiguration()
    marks = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total = fs.getContentSummary(path)
            changed = fs.getFileStatus(path).getModificationTime()
            marks.append((name, int(total.getLength()), (int(total.getFileCount()), int(changed))))
        else:
            marks.append((name, None, None))
    return tuple(marks)


def _local_mark(name: str, path: str) -> tuple:
    files = [path] if os.path.isfile(path) else [os.path.join(d, f) for d, _, found in os.walk(path) for f in found]
    if not files:
        return (name, None, None)
    stats = [os.stat(f) for f in files]
    return (name, sum(s.st_size for s in stats), (len(stats), max(s.st_mtime_ns for s in stats)))
