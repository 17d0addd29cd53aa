"""State that streams merge as it grows, and the collector's sessions (all rows are made up)."""

import datetime as dt
import os
import random

import pytest

import brute_force as bf
from compare import plain_rows, spark_rows
from ludex.operators import details
from ludex.plans import queries as q
from ludex.plans.jobs import committed_pieces
from ludex.streaming import monitor, state
from ludex.streaming.ingest import compacted_detail_stream, streamed_games
from test_streaming import DETAIL, detail_rows, land

NOON = dt.datetime(2025, 1, 31, 23, 50)


def pieces(folder):
    return sorted(p for p in os.listdir(folder) if not p.startswith("."))


def test_few_pieces_hold_all_batches(spark, tmp_path):
    folder = str(tmp_path / "table")
    table = state.GrowingTable(spark, folder, "id bigint", max_runs=3)
    most = 0
    for batch in range(20):
        assert table.before(batch).count() == batch
        table.write(spark.range(batch, batch + 1), batch)
        most = max(most, len(pieces(folder)))
        assert len(committed_pieces(spark, folder)) <= 4
    assert most <= 7 and sorted(r.id for r in table.rows().collect()) == list(range(20))
    # a replayed batch sees the state as it was before it, and replaces its rows
    assert table.before(19).count() == 19
    table.write(spark.range(50, 52), 19)
    assert sorted(r.id for r in table.rows().collect()) == [*range(19), 50, 51]


def test_stops_during_a_merge_lose_nothing(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "table")
    table = state.GrowingTable(spark, folder, "id bigint", max_runs=2)
    table.begin(spark.range(100, 103))
    table.write(spark.range(0, 1), 0)
    reader = table.rows()
    write = state.write_snapshot

    def stop(rows, path, below):
        write(rows, path, below)
        os.remove(os.path.join(path, f"before={below}", "_SUCCESS"))
        raise OSError("stopped before the snapshot was complete")

    monkeypatch.setattr(state, "write_snapshot", stop)
    with pytest.raises(OSError):
        table.write(spark.range(1, 2), 1)
    monkeypatch.undo()
    again = state.GrowingTable(spark, folder, "id bigint", max_runs=2)
    again.begin(spark.range(7))
    assert sorted(r.id for r in again.rows().collect()) == [0, 100, 101, 102]
    again.write(spark.range(1, 2), 1)
    again.write(spark.range(2, 3), 2)
    assert committed_pieces(spark, folder) == ["before=2", "run=2"]
    assert sorted(r.id for r in again.rows().collect()) == [0, 1, 2, 100, 101, 102]
    assert reader.count() == 4, "a reader that started before the merges still finds its files"


def test_compacted_stream_equals_one_batch_run(spark, tmp_path):
    rows = detail_rows()
    apps = spark.createDataFrame([(a, f"app {a}") for a in (10, 11, 12, 13, 14, 16)], "appid bigint, name string")
    prior = spark.createDataFrame([(16, "", "HTTP 500"), (16, "", "HTTP 500"), (99, "gone", "Success")], "appid bigint, name string, status string")
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, row in enumerate(rows[:6]):
        land(spark, [row], DETAIL, landing, f"a{i}", 1_700_000_000 + i)
    compacted_detail_stream(spark, landing, apps, prior, folder, max_files_per_trigger=1, max_runs=2)
    for i, row in enumerate(rows[3:]):
        land(spark, [row], DETAIL, landing, f"b{i}", 1_700_000_100 + i)
    ledger = compacted_detail_stream(spark, landing, apps, prior, folder, max_files_per_trigger=1, max_runs=2)

    pending = details.pending_ids(apps, prior)
    classified = details.classify_responses(details.resolve_attempts(spark.createDataFrame(rows, DETAIL)))
    assert spark_rows(ledger) == spark_rows(prior.unionByName(details.ledger_rows(classified, pending)))
    assert sorted(r.appid for r in streamed_games(spark, folder).collect()) == [10, 11, 13]
    assert len(committed_pieces(spark, os.path.join(folder, "ledger"))) <= 3


def sessions(requests, pause=305):
    """Requests in order, split wherever ``pause`` seconds pass without one."""
    found = []
    for at, status in sorted(requests, key=lambda r: r[0]):
        if not found or (at - found[-1][1]).total_seconds() >= pause:
            found.append([at, at, 0, 0, 0])
        found[-1][1] = at
        found[-1][2] += 1
        found[-1][3] += status == 429
        found[-1][4] += status not in (200, 429)
    return found


def test_sessions_over_batches_restarts_and_late_rows(spark, tmp_path):
    draw = random.Random(6)
    request = lambda i: (i, i, 1, draw.choice([200, 429, None, 503]), NOON + dt.timedelta(seconds=draw.randrange(40_000)), NOON, None)
    rows = [request(i) for i in range(150)] + [(900, 1, 1, 200, NOON - dt.timedelta(seconds=305), NOON, None), (901, 1, 1, 200, NOON, NOON, None)]
    draw.shuffle(rows)
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "state")
    for i in range(3):
        land(spark, rows[i * 50 : i * 50 + 60], DETAIL, landing, f"a{i}", 1_700_000_000 + i)
    monitor.collector_sessions(spark, landing, folder, max_files_per_trigger=1, max_runs=2)
    land(spark, rows[:70], DETAIL, landing, "again", 1_700_000_010)
    got = monitor.collector_sessions(spark, landing, folder, max_files_per_trigger=1, max_runs=2)
    want = sessions([(r[4], r[3]) for r in rows])
    assert len(want) > 3 and spark_rows(got) == plain_rows(map(tuple, want))


@pytest.mark.parametrize("folder_fixture", ["odd", "sf001"])
def test_sessions_of_landed_requests(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    requests = {r.response_id: (bf._ts(r.requested_at), bf._none(r.http_status)) for r in bf.load(folder, "detail_responses").itertuples()}
    assert spark_rows(q.collector_sessions(spark, folder)) == plain_rows(map(tuple, sessions(requests.values())))
