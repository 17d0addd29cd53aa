"""Streaming collectors against one batch run, across restarts and repeated deliveries (rows are made up)."""

import datetime as dt
import json
import os

from compare import spark_rows
from ludex.operators import details, stats
from ludex.streaming.ingest import detail_stream, stats_stream, streamed_games

DETAIL = "response_id bigint, appid bigint, attempt int, http_status int, requested_at timestamp, landed_at timestamp, body string"
STATS = "response_id bigint, steam_appid bigint, http_status int, fetched_at timestamp, body string"


def _game(appid, name, doc_id=None):
    return json.dumps({str(appid): {"success": True, "data": {"type": "game", "name": name, "steam_appid": doc_id or appid}}})


def detail_rows():
    t = dt.datetime(2025, 1, 1)
    at = [t + dt.timedelta(hours=h) for h in range(12)]
    return [
        (1, 10, 1, 429, at[0], at[0], None),
        (2, 11, 1, 200, at[0], at[1], _game(11, "Eleven")),
        (3, 10, 2, 429, at[1], at[2], None),
        (4, 12, 1, None, at[0], at[3], None),
        (5, 10, 3, 200, at[2], at[4], _game(10, "Ten")),
        (6, 13, 1, 200, at[3], at[5], _game(13, "Thirteen", 11)),
        (7, 14, 1, 429, at[4], at[6], None),
        (8, 15, 1, 200, at[5], at[7], _game(15, "Not listed")),
        (9, 11, 2, 200, at[6], at[8], _game(11, "Eleven again")),
        (10, 16, 1, 200, at[7], at[9], '{"16": {"success": false}}'),
    ]


def land(spark, rows, schema, folder, name, mtime):
    """Land one Parquet file in ``folder``; Spark writes it in a staging folder outside it first."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [p for p in os.listdir(staging) if p.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    with open(os.path.join(staging, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (mtime, mtime))


def test_detail_stream_equals_one_batch_run(spark, tmp_path):
    rows = detail_rows()
    apps = spark.createDataFrame([(a, f"app {a}") for a in (10, 11, 12, 13, 14, 16)], "appid bigint, name string")
    prior = spark.createDataFrame([(16, "", "HTTP 500")], "appid bigint, name string, status string")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    base = 1_700_000_000
    land(spark, rows[:3], DETAIL, landing, "a", base)
    land(spark, rows[3:6], DETAIL, landing, "b", base + 10)
    detail_stream(spark, landing, apps, prior, state, max_files_per_trigger=1)
    land(spark, rows[6:], DETAIL, landing, "c", base + 20)
    land(spark, rows[3:6], DETAIL, landing, "b-again", base + 30)
    streamed = detail_stream(spark, landing, apps, prior, state, max_files_per_trigger=1)

    everything = spark.createDataFrame(rows, DETAIL)
    pending = details.pending_ids(apps, prior)
    classified = details.classify_responses(details.resolve_attempts(everything))
    assert spark_rows(streamed) == spark_rows(details.ledger_rows(classified, pending))
    games = streamed_games(spark, state).select("appid", "doc_appid")
    assert spark_rows(games) == spark_rows(details.new_games(classified, pending).select("appid", "doc_appid"))
    assert sorted(r["appid"] for r in games.collect()) == [10, 11, 13]


def test_stats_stream_retries_failures_later(spark, tmp_path):
    t = dt.datetime(2025, 2, 1)
    rows = [
        (1, 1, 500, t, ""),
        (2, 2, 200, t + dt.timedelta(1), '{"positive": 5, "negative": 1, "owners": "0 .. 20,000", "tags": {"Indie": 3}}'),
        (3, 1, 200, t + dt.timedelta(2), "{}"),
        (4, 1, 200, t + dt.timedelta(3), '{"ccu": 7}'),
        (5, 2, 200, t + dt.timedelta(4), '{"positive": 9}'),
    ]
    worklist = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "steam_appid bigint, name string")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    base = 1_700_000_000
    land(spark, rows[:2], STATS, landing, "a", base)
    first = stats_stream(spark, landing, worklist, state, max_files_per_trigger=1)
    assert sorted(r["steam_appid"] for r in first.collect()) == [2]
    land(spark, rows[2:], STATS, landing, "b", base + 10)
    land(spark, rows[:2], STATS, landing, "a-again", base + 20)
    streamed = stats_stream(spark, landing, worklist, state, max_files_per_trigger=1)
    batch = stats.stats_rows(spark.createDataFrame(rows, STATS), worklist)
    assert spark_rows(streamed) == spark_rows(batch)
    got = {r["steam_appid"]: r for r in streamed.collect()}
    assert got[1]["ccu"] == 7 and got[2]["positive"] == 5
