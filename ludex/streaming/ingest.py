"""Streaming detail and statistics collection over a growing landing folder.

Responses land as Parquet files in arrival order (``landed_at`` for details,
``fetched_at`` for statistics).  Each micro-batch:

1. finds the ids still open: listed (or worklist) ids without a ledger row in
   the earlier ledger or in any *earlier* batch,
2. picks each open id's first deciding (or qualifying) response in the batch,
3. writes the batch's data folder, then its ledger folder, both as
   ``run=<batch_id>`` with overwrite.

The ledger folders are the only state, so no state store or watermark is
needed; they are merged as they grow (see ``state``).  Micro-batches take at
most ``max_files_per_trigger`` landed files, so a backlog is worked off in
bounded batches.  A batch that is replayed after a failure reads the same earlier
batches and overwrites its own folders, and copies of a delivery never count
twice because an id, once ledgered, is never revisited.  Insert-if-absent for
detail documents is checked against the store as it was when the stream
started, so the outcome does not depend on where batch boundaries fall.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import details, stats
from ludex.plans.jobs import STATS_LEDGER, STATS_STORE, STORE_SCHEMA, read_runs
from ludex.schemas import DETAIL_LEDGER, DETAIL_RESPONSES, STATS_RESPONSES
from ludex.streaming.state import MAX_RUNS, GrowingTable


def run_stream(source: DataFrame, process, checkpoint: str) -> None:
    """Hand everything that has landed to ``process(batch, batch_id)``, then stop."""
    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def detail_stream(
    spark: SparkSession,
    landing_dir: str,
    app_list: DataFrame,
    prior_ledger: DataFrame,
    state_dir: str,
    initial_store: DataFrame | None = None,
    max_files_per_trigger: int = 1000,
    max_runs: int = MAX_RUNS,
) -> DataFrame:
    """Consume every landed detail response; returns the ledger rows written by the stream.

    Stored games go to ``<state_dir>/games`` and ledger rows to
    ``<state_dir>/ledger``; progress is checkpointed in
    ``<state_dir>/_checkpoint`` so a later call resumes where this one stopped.
    A batch reads at most ``max_runs`` pieces of each, however many came before.
    """
    store = GrowingTable(spark, os.path.join(state_dir, "games"), STORE_SCHEMA, max_runs)
    ledger = GrowingTable(spark, os.path.join(state_dir, "ledger"), DETAIL_LEDGER, max_runs)
    earlier_ledger = prior_ledger.select("appid")
    before = initial_store.select("doc_appid") if initial_store is not None else None

    def process(batch: DataFrame, batch_id: int) -> None:
        decided = earlier_ledger.unionByName(ledger.before(batch_id).select("appid"))
        pending = details.pending_ids(app_list, decided)
        resolved = details.resolve_attempts(batch).join(pending.select("appid"), "appid", "left_semi")
        # parsed once for both writes; a lost block is recomputed from the replayable batch
        classified = details.classify_responses(resolved).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.write(details.new_games(classified, pending, before), batch_id)
            ledger.write(details.ledger_rows(classified, pending), batch_id)
        finally:
            classified.unpersist()

    source = (
        spark.readStream.schema(DETAIL_RESPONSES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    )
    run_stream(source, process, os.path.join(state_dir, "_checkpoint"))
    return ledger.rows()


def compacted_detail_stream(
    spark: SparkSession,
    landing_dir: str,
    app_list: DataFrame,
    prior_ledger: DataFrame,
    state_dir: str,
    max_files_per_trigger: int = 1000,
    max_runs: int = MAX_RUNS,
) -> DataFrame:
    """As ``detail_stream``, with the earlier ledger as the first piece of the state; returns the whole ledger."""
    ledger = GrowingTable(spark, os.path.join(state_dir, "ledger"), DETAIL_LEDGER, max_runs)
    ledger.begin(prior_ledger.select("appid", "name", "status"))
    none = prior_ledger.limit(0)
    return detail_stream(spark, landing_dir, app_list, none, state_dir, None, max_files_per_trigger, max_runs)


def streamed_games(spark: SparkSession, state_dir: str) -> DataFrame:
    """Games stored by a detail stream."""
    return read_runs(spark, os.path.join(state_dir, "games"), STORE_SCHEMA)


def stats_stream(
    spark: SparkSession,
    landing_dir: str,
    worklist: DataFrame,
    state_dir: str,
    max_files_per_trigger: int = 1000,
    max_runs: int = MAX_RUNS,
) -> DataFrame:
    """Consume every landed statistics response; returns the statistics rows written by the stream.

    Ids without a qualifying response stay open for later batches.
    """
    store = GrowingTable(spark, os.path.join(state_dir, "stats"), STATS_STORE, max_runs)
    ledger = GrowingTable(spark, os.path.join(state_dir, "ledger"), STATS_LEDGER, max_runs)
    wanted = worklist.where(F.col("steam_appid").isNotNull())

    def process(batch: DataFrame, batch_id: int) -> None:
        pending = stats.stats_pending(wanted, ledger.before(batch_id))
        written = store.write(stats.stats_rows(batch, pending), batch_id).select("steam_appid")
        ledger.write(pending.join(written, "steam_appid", "left_semi").select("steam_appid", "name"), batch_id)

    source = (
        spark.readStream.schema(STATS_RESPONSES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    )
    run_stream(source, process, os.path.join(state_dir, "_checkpoint"))
    return store.rows()
