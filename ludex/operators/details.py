"""Game-detail collection: landed HTTP responses to statuses, stored games and the ledger.

A request is retried up to three times when rate limited (HTTP 429).  Its
deciding response is the first, by (landed_at, response_id), among attempts
1-3 that is not a 429, or a 429 at attempt 3.  Copies of one delivery (same
response_id) never change which row is first, so no separate deduplication
shuffle is needed.

Statuses, first match wins::

    Network error                 no HTTP status, or 200 with a body that is not JSON
    Too Many Requests - Skipped   429 (the third one)
    HTTP <code>                   any other non-200
    No valid data                 JSON null, not an object, or no member named by the id
    Invalid App ID                that member's success is not true
    No valid data                 data missing or not an object
    Not a game (Type: <type> )    data.type is not exactly 'game' (None when absent)
    Success
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.json import is_valid_json, members
from ludex.operators.applist import ARRIVAL
from ludex.operators.ordering import first_of_repeated, with_dense_index, with_id_in

SUCCESS = "Success"
NETWORK_ERROR = "Network error"
RATE_LIMITED = "Too Many Requests - Skipped"
NO_VALID_DATA = "No valid data"
INVALID_APP_ID = "Invalid App ID"

RESOLVED_COLUMNS = ["appid", "response_id", "attempt", "http_status", "landed_at", "body"]


def resolve_attempts(responses: DataFrame, max_attempts: int = 3) -> DataFrame:
    """The one deciding response per requested appid; ids with only early 429s have no row."""
    status = F.col("http_status")
    deciding = F.coalesce(status != 429, F.lit(True)) | (F.col("attempt") == max_attempts)
    candidates = responses.where(F.col("attempt").between(1, max_attempts) & deciding)
    return first_of_repeated(candidates, "appid", ["landed_at", "response_id"]).select(*RESOLVED_COLUMNS)


def classify_responses(resolved: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Status and returned document per resolved request.

    Columns: appid, status, doc_appid, game_json, doc_name, landed_at, and those named by ``carry``.
    """
    key = F.col("appid").cast("string")
    status = F.col("http_status")
    doc_type = F.col("_head.type")

    verdict = (
        F.when(status.isNull(), F.lit(NETWORK_ERROR))
        .when(status == 429, F.lit(RATE_LIMITED))
        .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string")))
        .when(~is_valid_json("body"), F.lit(NETWORK_ERROR))
        .when(F.col("_env").isNull() | ~F.map_contains_key(F.col("_env"), key), F.lit(NO_VALID_DATA))
        .when(~F.coalesce(F.col("_entry.success"), F.lit(False)), F.lit(INVALID_APP_ID))
        .when(F.col("_head").isNull(), F.lit(NO_VALID_DATA))
        .when(~F.coalesce(doc_type == F.lit("game"), F.lit(False)),
              F.concat(F.lit("Not a game (Type: "), F.coalesce(doc_type, F.lit("None")), F.lit(" )")))
        .otherwise(F.lit(SUCCESS))
    )
    staged = resolved.select("appid", "http_status", "body", "landed_at", *carry, members("body").alias("_env"))
    entry = F.try_element_at(F.col("_env"), key)
    staged = staged.withColumn("_entry", F.from_json(entry, "struct<success:boolean,data:string>"))
    # null unless data is an object; a JSON string that looks like one is not
    head = F.from_json(entry, "struct<data:struct<type:string,steam_appid:bigint,name:string>>")["data"]
    staged = staged.withColumn("_head", head)
    classified = staged.withColumn("status", verdict)
    has_doc = F.col("status").startswith("Not a game") | (F.col("status") == SUCCESS)
    return classified.select(
        "appid",
        "status",
        F.when(has_doc, F.col("_head.steam_appid")).alias("doc_appid"),
        F.when(has_doc, F.col("_entry.data")).alias("game_json"),
        F.when(has_doc, F.col("_head.name")).alias("doc_name"),
        "landed_at",
        *carry,
    )


def pending_ids(worklist: DataFrame, processed: DataFrame, key: str = "appid") -> DataFrame:
    """Worklist rows whose id is not processed yet (anti join); null ids never match.

    The processed side is reduced to distinct ids first (combined map-side), so
    an id repeated many times in an append-only ledger is not shuffled whole.
    """
    return worklist.join(processed.select(key).distinct(), key, "left_anti")


def request_batches(listings: DataFrame, ledger: DataFrame, size: int = 200) -> DataFrame:
    """Listed ids without a ledger row, numbered by arrival of their listing and dealt into batches of ``size``."""
    left = with_dense_index(pending_ids(listings, ledger), [*ARRIVAL, "appid"], "position")
    return left.select("appid", "name", "position", F.floor(F.col("position") / size).alias("batch"))


def ledger_rows(classified: DataFrame, pending: DataFrame) -> DataFrame:
    """One ledger row per pending appid with a resolved request: (appid, name, status)."""
    rows = classified.join(pending.select("appid"), "appid", "left_semi")
    name = F.when(F.col("status") == SUCCESS, F.coalesce(F.col("doc_name"), F.lit(""))).otherwise(F.lit(""))
    return rows.select("appid", name.alias("name"), "status")


def new_games(classified: DataFrame, pending: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Documents of successful pending requests, insert-if-absent against ``stored`` doc_appids.

    Two requests of the same run returning the same doc_appid are both kept.
    Columns: appid, doc_appid, landed_at, game_json.
    """
    games = with_id_in(classified.where(F.col("status") == SUCCESS), pending, "appid").select(
        "appid", "doc_appid", "landed_at", "game_json"
    )
    if stored is not None:
        known = stored.select("doc_appid").where(F.col("doc_appid").isNotNull()).distinct()
        games = games.join(known, "doc_appid", "left_anti")
        games = games.select("appid", "doc_appid", "landed_at", "game_json")
    return games


def processed_ids(ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct non-null ids of the ledger and of stored documents: (appid)."""
    ids = ledger.select("appid").unionByName(stored.select(F.col("doc_appid").alias("appid")))
    return ids.where(F.col("appid").isNotNull()).distinct()


def missing_ids(expected: DataFrame, ledger: DataFrame, key: str = "appid") -> DataFrame:
    """Expected rows whose id has no ledger row; stored documents do not count."""
    return expected.join(ledger.select(key).distinct(), key, "left_anti")


def ingest_progress(stored: DataFrame, ledger: DataFrame, listed: DataFrame) -> DataFrame:
    """(stored_games, ledger_rows, listed, percent_complete) for one collection state."""
    counts = (
        stored.select(F.lit(1).alias("_s"), F.lit(0).alias("_l"), F.lit(0).alias("_a"))
        .unionByName(ledger.select(F.lit(0).alias("_s"), F.lit(1).alias("_l"), F.lit(0).alias("_a")))
        .unionByName(listed.select(F.lit(0).alias("_s"), F.lit(0).alias("_l"), F.lit(1).alias("_a")))
        .agg(
            F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("stored_games"),
            F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("ledger_rows"),
            F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("listed"),
        )
    )
    pct = F.round(F.try_divide(F.col("ledger_rows") * F.lit(100.0), F.col("listed").cast("double")), 2)
    return counts.select("stored_games", "ledger_rows", "listed", pct.cast("double").alias("percent_complete"))


def status_summary(ledger: DataFrame) -> DataFrame:
    """(status, rows, percent) of a ledger: how requests ended, to watch error rates between runs."""
    counts = ledger.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    # one row per distinct status text: the window runs over that small set only
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("status", "rows", F.round(F.col("rows") * F.lit(100.0) / total, 2).alias("percent"))
