"""Game tables refreshed from later responses against tables built from all of them (rows are made up)."""

import datetime as dt
import json
from collections import defaultdict
from pathlib import Path

import pytest

import brute_force as bf
from compare import plain_rows, spark_rows
from ludex.plans import queries as q
from ludex.plans import refresh
from ludex.schemas import DETAIL_RESPONSES

START = dt.datetime(2025, 1, 1)


def answer(number, game, hours, name, **fields):
    data = {"type": "game", "steam_appid": game, "name": name, "categories": [{"id": 1}, {"id": 2}], "genres": [{"id": "3"}], **fields}
    at = START + dt.timedelta(hours=hours)
    return (number, game, 1, 200, at, at, json.dumps({str(game): {"success": True, "data": data}}))


FIRST = [answer(i, i, 0, f"game {i}", supported_languages="English, French") for i in range(1, 40)]
LATER = [
    answer(101, 5, 9, "five again", categories=None, supported_languages="German"), answer(102, 5, 8, "five in between"), answer(103, 77, 1, "new"),
    answer(1, 1, 0, "game 1", supported_languages="English, French"), answer(104, 8, -5, "older"), answer(105, 9, 0, "same time, higher id"),
]


def contents(spark, folder):
    return {name: spark_rows(refresh.game_table(spark, folder, name)) for name in refresh.TABLES}


def stored(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).glob("version=*/**/*.parquet")}


def test_refreshed_tables_equal_a_full_build(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, DETAIL_RESPONSES)
    kept, whole = str(tmp_path / "kept"), str(tmp_path / "whole")
    assert refresh.refresh_game_tables(frame(FIRST), kept, parts=8) == 39
    before = stored(kept)
    assert refresh.refresh_game_tables(frame(LATER), kept) == 3
    assert refresh.refresh_game_tables(frame(FIRST + LATER), whole, parts=5) == 40
    assert contents(spark, kept) == contents(spark, whole)
    changes = {r.steam_appid: r for r in refresh.changed_games(spark, kept).collect()}
    assert {g: r.change for g, r in changes.items() if r.change != "kept"} == {5: "updated", 77: "added", 9: "updated"}
    assert (changes[5].name, changes[5].category_rows, changes[5].language_rows, changes[8].category_rows) == ("five again", 0, 1, 2)

    # files of the first version stay, and the second one holds the parts of three games only
    after = stored(kept)
    assert before.items() < after.items()
    assert 0 < len({p.parent.name for p in after.keys() - before.keys()}) <= 3
    assert refresh.refresh_game_tables(frame(LATER), kept) == 0 and stored(kept) == after


def test_documents_are_parsed_once_for_all_tables(spark, tmp_path, monkeypatch):
    folder, plans, tables_of = str(tmp_path / "tables"), [], refresh._tables_of

    def recorded(documents):
        made = tables_of(documents)
        plans.extend(rows._jdf.queryExecution().optimizedPlan().toString() for rows in made.values())
        return made

    monkeypatch.setattr(refresh, "_tables_of", recorded)
    odd = answer(201, 5, 9, None, categories=None, genres="none", developers="bare", supported_languages="", release_date=3)
    no_game = (202, 6, 1, 200, START, START, None)
    for rows in (FIRST, [odd, odd, no_game]):
        refresh.refresh_game_tables(spark.createDataFrame(rows, DETAIL_RESPONSES), folder, parts=4)
    assert len(plans) == 2 * len(refresh.TABLES) and not any("from_json" in plan for plan in plans)
    row = lambda name: [r[1:] for r in refresh.game_table(spark, folder, name).where("steam_appid = 5").collect()]
    assert row("sources") == [(START + dt.timedelta(hours=9), 201)]
    assert row("overall_info") == [("game", "N/A", None, False, "N/A", "N/A", "N/A")]
    assert (row("pricing_info"), row("content_info")) == ([(False, "N/A", 0, None, None)], [(None, None, None)])
    assert row("gametype_info") == row("language_info") == []
    assert refresh.game_table(spark, folder, "sources").count() == 39


def test_a_stopped_refresh_leaves_the_tables_and_is_redone(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    refresh.refresh_game_tables(spark.createDataFrame(FIRST, DETAIL_RESPONSES), folder, parts=4)
    before = contents(spark, folder)
    write = refresh.write_run

    def stop(rows, path, run):
        if path.endswith("parts"):
            raise OSError("stopped before the list of parts")
        write(rows, path, run)

    monkeypatch.setattr(refresh, "write_run", stop)
    with pytest.raises(OSError):
        refresh.refresh_game_tables(spark.createDataFrame(LATER, DETAIL_RESPONSES), folder)
    assert contents(spark, folder) == before
    monkeypatch.undo()
    assert refresh.refresh_game_tables(spark.createDataFrame(LATER, DETAIL_RESPONSES), folder) == 3


@pytest.mark.parametrize("folder_fixture", ["odd", "sf001"])
def test_landed_games(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    built = dt.datetime(2025, 2, 1)
    responses = defaultdict(list)
    for response_id, (game, requested_at, landed_at, doc) in bf.answers(folder).items():
        responses[game].append((requested_at, response_id, landed_at, doc))
    latest = {game: max(rows, key=lambda r: r[:2]) for game, rows in responses.items()}
    docs = {game: r[3] for game, r in latest.items()}
    info, prices = {r[0]: r for r in bf.overall_info(docs)}, {r[0]: r for r in bf.pricing_info(docs)}
    want = []
    for game, (_, response_id, landed_at, doc) in latest.items():
        change = "added" if all(r[2] >= built for r in responses[game]) else "updated" if landed_at >= built else "kept"
        one = {game: doc}
        counts = len(list(bf.gametype_info(one))), len(list(bf.language_info(one)))
        want.append((game, change, response_id, info[game][2], info[game][3], prices[game][2], prices[game][5], *counts))
    assert len({w[1] for w in want}) == 3
    assert spark_rows(q.refresh_game_tables(spark, folder)) == plain_rows(want)


def test_no_responses(spark, tmp_path):
    assert refresh.refresh_game_tables(spark.createDataFrame([], DETAIL_RESPONSES), str(tmp_path / "none")) == 0
    assert refresh.changed_games(spark, str(tmp_path / "none")).collect() == []
