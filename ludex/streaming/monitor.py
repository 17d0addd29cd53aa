"""Streaming monitors of the collector: its request rate and its working sessions.

Each micro-batch writes the requests it is the first to report, then what they
add to the result, both as pieces of their own, so a replayed batch changes
nothing.  Copies of a request carry the same request time: a batch compares
itself only with earlier requests of its own time span.  Late requests count,
however late they are: they add to their window, and may join two sessions.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.dates import utc_day
from ludex.schemas import DETAIL_RESPONSES
from ludex.streaming.ingest import run_stream
from ludex.streaming.state import MAX_RUNS, GrowingTable

REQUESTS = "response_id bigint, requested_at timestamp, http_status int"
WINDOW_COUNTS = "window_start timestamp, requests bigint, rate_limited bigint, failed bigint"


SESSIONS = "session_start timestamp, session_end timestamp, requests bigint, rate_limited bigint, failed bigint"
COUNTS = ["requests", "rate_limited", "failed"]

#: The collector pauses so many seconds after each batch of requests.
PAUSE = 305


def _outcomes() -> list[Column]:
    status = F.col("http_status")
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status.isNull() | ~status.isin(200, 429)).alias("failed"),
    ]


def count_requests(requests: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Requests, rate-limited and failed ones per window of request time."""
    return requests.groupBy(F.window("requested_at", width)["start"].alias("window_start")).agg(*_outcomes())


def _summed_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _joined_sessions(parts: DataFrame, pause: int, keys: list[str]) -> DataFrame:
    """Join parts of sessions that overlap or lie less than ``pause`` seconds apart, within each of ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(earlier)
    fresh = F.coalesce(gap >= pause * 1_000_000, F.lit(True)).cast("int")
    numbered = parts.withColumn("_fresh", fresh).withColumn("_session", F.sum("_fresh").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in COUNTS]
    ).drop("_session")


def join_sessions(parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """The sessions that parts of them add up to, whatever requests each part was made from.

    Parts are joined within the day of their start, which leaves fewer of them than pauses fit into a day, and only
    those are put in one order.
    """
    daily = _joined_sessions(parts.withColumn("_day", utc_day("session_start")), pause, ["_day"])
    return _joined_sessions(daily.drop("_day"), pause, [])


def request_sessions(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Requests split wherever none follows for ``pause`` seconds: (session_start, session_end, requests, ...)."""
    moments = requests.groupBy("requested_at").agg(*_outcomes())
    return join_sessions(moments.select(F.col("requested_at").alias("session_start"), F.col("requested_at").alias("session_end"), *COUNTS), pause)


def _follow_requests(
    spark: SparkSession, landing_dir: str, state_dir: str, results: GrowingTable, summarise: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int,
) -> DataFrame:
    """Hand the requests that each batch is the first to report to ``summarise``; returns all its results."""
    seen = GrowingTable(spark, os.path.join(state_dir, "requests"), REQUESTS, results.max_runs)

    def process(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select("response_id", "requested_at", "http_status").dropDuplicates(["response_id"])
        first, last = batch.agg(F.min("requested_at"), F.max("requested_at")).first()
        earlier = seen.before(batch_id).where(F.col("requested_at").between(first, last))
        new = seen.write(asked.join(earlier.select("response_id"), "response_id", "left_anti"), batch_id)
        results.write(summarise(new), batch_id)

    source = (
        spark.readStream.schema(DETAIL_RESPONSES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    )
    run_stream(source, process, os.path.join(state_dir, "_checkpoint"))
    return results.rows()


def request_rates(
    spark: SparkSession, landing_dir: str, state_dir: str, limit: int = 200, max_files_per_trigger: int = 1000, max_runs: int = MAX_RUNS
) -> DataFrame:
    """Consume the landed responses not read yet; returns all windows, with those over ``limit`` requests marked."""
    counts = GrowingTable(spark, os.path.join(state_dir, "counts"), WINDOW_COUNTS, max_runs, merge=_summed_windows)
    rows = _follow_requests(spark, landing_dir, state_dir, counts, count_requests, max_files_per_trigger)
    return _summed_windows(rows).withColumn("over_limit", F.col("requests") > limit)


def collector_sessions(
    spark: SparkSession, landing_dir: str, state_dir: str, pause: int = PAUSE, max_files_per_trigger: int = 1000, max_runs: int = MAX_RUNS
) -> DataFrame:
    """Consume the landed responses not read yet; returns all working sessions between pauses of ``pause`` seconds."""
    merge = lambda parts: join_sessions(parts, pause)
    sessions = GrowingTable(spark, os.path.join(state_dir, "sessions"), SESSIONS, max_runs, merge=merge)
    return merge(_follow_requests(spark, landing_dir, state_dir, sessions, lambda new: request_sessions(new, pause), max_files_per_trigger))
