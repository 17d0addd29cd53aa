"""Writing jobs: each runs a chain of operators and stores its layer.

Jobs that keep state across runs (the detail and statistics collectors) use
numbered run folders: run ``n`` writes its data folder first and its ledger
folder second, both with overwrite, and only reads runs below ``n``.  A run
that stopped between the two writes is simply redone with the same number, so
a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import logging
import os
import re
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import applist, details, documents, languages, pricing, stats, tables
from ludex.schemas import CLEAN_DOCUMENT_COLUMNS, COLLECTION_COLUMNS, DETAIL_LEDGER
from ludex.sources.files import (
    TEXT_COMPRESSION,
    export_clean_tables,
    load_collection,
    read_csv_table,
    read_json_documents,
    replace_table,
    replace_tables,
    run_concurrently,
    write_json_chunks,
    write_json_documents,
)

log = logging.getLogger(__name__)

_RUN = re.compile(r"^run=(\d+)$")
_SNAPSHOT = re.compile(r"^before=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, folder: str, name: re.Pattern) -> list[int]:
    """Numbers of the subfolders of that name whose write finished (``<name>/_SUCCESS``)."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = name.match(status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def committed_runs(spark: SparkSession, folder: str) -> list[int]:
    """Run numbers under ``folder`` whose write finished (``run=<n>/_SUCCESS``)."""
    return _committed(spark, folder, _RUN)


def committed_pieces(spark: SparkSession, folder: str, below: int | None = None) -> list[str]:
    """The subfolders that together hold every committed run (optionally only those below ``below``) once.

    A snapshot ``before=<n>`` holds all runs below n; the latest one stands for them and for earlier snapshots.
    """
    inside = lambda n, limit: below is None or n <= limit
    # runs are listed first: a snapshot that is completed meanwhile only makes some of them superfluous
    runs = [r for r in committed_runs(spark, folder) if inside(r + 1, below)]
    snapshots = [n for n in _committed(spark, folder, _SNAPSHOT) if inside(n, below)]
    start = max(snapshots, default=0)
    return [f"before={start}"] * bool(snapshots) + [f"run={r}" for r in runs if r >= start]


def read_runs(spark: SparkSession, folder: str, schema: str, below: int | None = None) -> DataFrame:
    """Union of committed runs (optionally only those below ``below``), without the run column."""
    paths = [os.path.join(folder, piece) for piece in committed_pieces(spark, folder, below)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_snapshot(df: DataFrame, folder: str, below: int) -> None:
    """Write all rows of the runs below ``below`` as one piece; files are as large as AQE's advisory size."""
    df.hint("rebalance").write.mode("overwrite").parquet(os.path.join(folder, f"before={below}"))


def write_run(df: DataFrame, folder: str, run: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"run={run}"))


# ---------------------------------------------------------------- application list


def ingest_app_list(envelopes: DataFrame, out_path: str) -> tuple[DataFrame, int]:
    """Write the valid-application table (replacing it) and count pages that failed to parse.

    The count and the write are independent passes, submitted together.
    """
    done = run_concurrently({
        "failures": lambda: applist.unparsed_envelopes(envelopes).count(),
        "table": lambda: replace_table(applist.valid_apps(envelopes), out_path),
    })
    if done["failures"]:
        log.warning("%d application-list pages are not valid JSON", done["failures"])
    return done["table"], done["failures"]


# ---------------------------------------------------------------- game details

STORE_SCHEMA = "appid bigint, doc_appid bigint, landed_at timestamp, game_json string"


def collect_game_details(
    spark: SparkSession, envelopes: DataFrame, responses: DataFrame, prior_ledger: DataFrame, state_dir: str
) -> DataFrame:
    """One detail-collection run: stored games, an appended ledger and a progress report.

    Listed ids already in the ledger (the earlier ledger plus every committed
    run) are skipped; error statuses are final.  Returns the full ledger: the
    earlier rows unchanged, then the rows of each run.
    """
    apps, _ = ingest_app_list(envelopes, os.path.join(state_dir, "app_list"))
    store_dir = os.path.join(state_dir, "games")
    ledger_dir = os.path.join(state_dir, "ledger")
    done = committed_runs(spark, ledger_dir)
    run = (max(done) + 1) if done else 0
    earlier = prior_ledger.select("appid", "name", "status").unionByName(read_runs(spark, ledger_dir, DETAIL_LEDGER, run))
    pending = details.pending_ids(apps, earlier)
    # one deciding response per id first (partial, before any shuffle), then keep pending ids
    resolved = details.resolve_attempts(responses).join(pending.select("appid"), "appid", "left_semi")
    # parsed once for both writes; a lost block is recomputed from the landed responses
    classified = details.classify_responses(resolved).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored_before = read_runs(spark, store_dir, STORE_SCHEMA, run)
        write_run(details.new_games(classified, pending, stored_before), store_dir, run)
        write_run(details.ledger_rows(classified, pending), ledger_dir, run)
    finally:
        classified.unpersist()
    full_ledger = prior_ledger.select("appid", "name", "status").unionByName(read_runs(spark, ledger_dir, DETAIL_LEDGER))
    progress = details.ingest_progress(read_runs(spark, store_dir, STORE_SCHEMA), full_ledger, apps)
    replace_table(progress, os.path.join(state_dir, "progress"))
    return full_ledger


def plan_remaining_requests(envelopes: DataFrame, ledger_csv: str, batch_size: int = 200) -> DataFrame:
    """Batches of the detail requests left by a run that kept its ledger as headed CSV (an absent file is empty)."""
    ledger = read_csv_table(envelopes.sparkSession, ledger_csv, DETAIL_LEDGER, missing_ok=True)
    listings = applist.first_listings(applist.valid_entries(applist.app_list_entries(envelopes)))
    return details.request_batches(listings, ledger, batch_size)


def stored_games(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every stored game document of a detail-collection state folder."""
    return read_runs(spark, os.path.join(state_dir, "games"), STORE_SCHEMA)


# ---------------------------------------------------------------- statistics

STATS_LEDGER = "steam_appid bigint, name string"
STATS_STORE = (
    "steam_appid bigint, positive bigint, negative bigint, owners string, median_forever bigint, "
    "median_2weeks bigint, ccu bigint, tags map<string,bigint>"
)


def collect_game_stats(spark: SparkSession, stored: DataFrame, responses: DataFrame, state_dir: str) -> DataFrame:
    """One statistics run: worklist, insert-if-absent store and appended ledger.

    Only games with a qualifying response are ledgered; the others stay
    pending and a later run retries them.  Returns the full ledger.
    """
    worklist = replace_table(stats.stats_worklist(stored), os.path.join(state_dir, "worklist"))
    store_dir = os.path.join(state_dir, "stats")
    ledger_dir = os.path.join(state_dir, "ledger")
    done = committed_runs(spark, ledger_dir)
    run = (max(done) + 1) if done else 0
    earlier = read_runs(spark, ledger_dir, STATS_LEDGER, run)
    pending = stats.stats_pending(worklist, earlier)
    rows = stats.stats_rows(responses, pending)
    rows = rows.join(read_runs(spark, store_dir, STATS_STORE, run).select("steam_appid"), "steam_appid", "left_anti")
    write_run(rows, store_dir, run)
    new_ids = spark.read.schema(STATS_STORE).parquet(os.path.join(store_dir, f"run={run}")).select("steam_appid")
    write_run(pending.join(new_ids, "steam_appid", "left_semi").select("steam_appid", "name"), ledger_dir, run)
    return read_runs(spark, ledger_dir, STATS_LEDGER)


def stats_store(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every statistics row of a statistics-collection state folder."""
    return read_runs(spark, os.path.join(state_dir, "stats"), STATS_STORE)


# ---------------------------------------------------------------- documents

#: Documents in one part of the cleaned document file: some 100 MB of text.
DOCUMENTS_IN_FILE = 50_000


def clean_game_details(stored: DataFrame, out_path: str, carry: list[str] | None = None) -> DataFrame:
    """Stored documents to pruned documents with parsed languages, written as a JSON Lines file.

    ``carry`` names stored columns kept beside the document (the collection
    step needs ``landed_at`` for arrival order).  The file is replaced.
    """
    extra = list(carry or [])
    cleaned = documents.clean_documents(documents.prune_documents(stored, carry=extra))
    write_json_documents(cleaned, out_path, TEXT_COMPRESSION, DOCUMENTS_IN_FILE)
    schema = CLEAN_DOCUMENT_COLUMNS + "".join(f", {c} {stored.schema[c].dataType.simpleString()}" for c in extra)
    return read_json_documents(stored.sparkSession, out_path, schema)


def load_document_collection(cleaned: DataFrame, chunk_dir: str, collection_path: str, chunk_size: int = 1000) -> DataFrame:
    """Number documents in arrival order (landed_at, then appid), write 1,000-document chunks, load them all."""
    numbered = documents.number_arrivals(cleaned, ["landed_at", "appid"], "ingest_seq", chunk_size)
    write_json_chunks(numbered, chunk_dir, "ingest_seq", chunk_size, TEXT_COMPRESSION)
    return load_collection(cleaned.sparkSession, chunk_dir, COLLECTION_COLUMNS, collection_path)


def build_game_tables(collection: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Deduplicate the collection, check it, and write the five normalised tables (replacing them)."""
    deduped = replace_table(documents.first_document_per_game(collection), os.path.join(out_dir, "deduplicated"))
    repeated = documents.duplicate_keys(deduped).count()
    if repeated:
        raise RuntimeError(f"{repeated} game ids are still stored more than once")
    games = tables.games_only(deduped)
    built = {
        "overall_info": tables.overall_info(games),
        "pricing_info": tables.pricing_info(games),
        "gametype_info": tables.gametype_info(games),
        "language_info": tables.language_info(games),
        "content_info": tables.content_info(games),
    }
    return replace_tables(built, out_dir)


# ---------------------------------------------------------------- report tables


def clean_report_tables(
    overall: DataFrame,
    tags: DataFrame,
    language_rows: DataFrame,
    pricing_table: DataFrame,
    rates: DataFrame,
    aliases: DataFrame,
    valid_names: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write overall, tags and languages (aliases repaired), export them as CSV, report problems.

    ``language_rows`` is the split language table before repair.  Writes the
    invalid-language and conversion reports next to the tables and returns
    (table_name, row_count) for the three tables.
    """
    repaired = languages.remap_languages(language_rows, aliases)
    stored = replace_tables(
        {
            "overall": overall,
            "tags": tags,
            "languages": repaired.select("steam_appid", "supported_language"),
            "invalid_languages": languages.invalid_languages(language_rows, valid_names),
            "conversion_report": pricing.conversion_outcomes(pricing_table, rates),
        },
        out_dir,
    )
    written = {name: stored[name] for name in ("overall", "tags", "languages")}
    export_clean_tables(written, os.path.join(out_dir, "export"))
    return tables.table_row_counts(written)


def write_language_support(support: DataFrame, out_dir: str) -> DataFrame:
    """Replace the language-support table and the report of its unknown names; returns the table."""
    written = replace_table(support, os.path.join(out_dir, "language_support"))
    replace_table(languages.unknown_languages(written), os.path.join(out_dir, "unknown_languages"))
    return written


def write_reports(named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as its own table (writes submitted concurrently); returns (report_name, row_count)."""
    stored = replace_tables(named, out_dir)
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts)


