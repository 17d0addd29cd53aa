"""Damaged responses and extreme values; all of them are made up for the test."""

import datetime as dt

import pytest

from ludex.operators import applist, details, pricing, stats, tables, trends
from ludex.sources import files
from ludex.sources.landed import folder_fingerprint

NOW = dt.datetime(2025, 1, 1)


def test_documents_of_chunks_beyond_a_million_come_back(spark, tmp_path):
    docs = spark.createDataFrame([(i,) for i in (5, 100_000_000, 1_000_000_000, 1_000_001_000, 1_000_001_001)], "ingest_seq long")
    files.write_json_chunks(docs, str(tmp_path / "chunks"))
    back = files.load_collection(spark, str(tmp_path / "chunks"), "ingest_seq long", str(tmp_path / "all"))
    assert sorted(r.ingest_seq for r in back.collect()) == sorted(r.ingest_seq for r in docs.collect())


@pytest.mark.parametrize("body, status", [
    ('{"7": {"success": true, "data": {"type": "game", "name": "A"}}}', "Success"),
    ('{"7": {"success": true, "data": {"type": "game", "name": "A"}}} <html>', "Network error"),
    ("{'7': {'success': true, 'data': {'type': 'game'}}}", "Network error"),
    ('{"7": {"success": true, "data": "{\\"type\\": \\"game\\"}"}}', "No valid data"),
    ('{"7": {"success": true, "data": {}}}', "Not a game (Type: None )"),
    ('{"7": {"success": true}}', "No valid data"), ("null", "No valid data"), ("", "Network error"), (None, "Network error"),
])
def test_status_of_damaged_bodies(spark, body, status):
    rows = spark.createDataFrame([(7, 1, 1, 200, NOW, body)], "appid long, response_id long, attempt int, http_status int, landed_at timestamp, body string")
    assert details.classify_responses(rows).first().status == status


def test_application_list_keeps_the_entries_beside_a_malformed_one(spark):
    bodies = ['{"applist": {"apps": [5, {"appid": 1, "name": "a"}, "x", {"appid": 2, "name": "b"}]}}', '{"applist": {"apps": [{"appid": 3, "name": "c"}]}} more']
    pages = spark.createDataFrame([(i, NOW, "f", b) for i, b in enumerate(bodies)], "envelope_id long, fetched_at timestamp, source_file string, body string")
    assert sorted(map(tuple, applist.valid_apps(pages).collect())) == [(1, "a"), (2, "b")]
    assert [r.envelope_id for r in applist.unparsed_envelopes(pages).collect()] == [1]


def test_statistics_with_trailing_text_do_not_qualify(spark):
    rows = spark.createDataFrame([(1, 200, '{"positive": 1}'), (2, 200, '{"positive": 1} x'), (3, 200, "{}"), (4, 200, "[1]")], "steam_appid long, http_status int, body string")
    assert [r.steam_appid for r in stats.qualifying_responses(rows).collect()] == [1]


def test_owner_ranges(spark):
    rows = [(1, "-3..0"), (2, "20,000 .. 50,000"), (3, "1\t..3"), (4, "9223372036854775807..9223372036854775807"), (5, None)]
    found = stats.owners_estimate(spark.createDataFrame(rows, "steam_appid long, owners string")).collect()
    assert {r.steam_appid: r.owners_estimate for r in found} == {1: -1, 2: 35_000, 3: None, 4: None, 5: None}


def test_coverage_has_a_row_for_each_table_without_games(spark):
    none = spark.createDataFrame([], "steam_appid long")
    assert sorted(map(tuple, tables.coverage_report({"a": none, "b": none}, none).collect())) == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_every_language_has_a_column(spark):
    counts = spark.createDataFrame([(2020, f"L{i:02}", 1) for i in range(5001)], "release_year int, supported_language string, game_count long")
    names = trends.language_columns(counts)
    wide = trends.language_year_pivot(counts, names)
    assert len(names) == 5001 and wide.columns == ["release_year", *names] and tuple(wide.first()) == (2020, *[1] * 5001)
    alike = spark.createDataFrame([(2020, "Thai", 1), (2020, "thai", 2)], "release_year int, supported_language string, game_count long")
    assert trends.language_year_pivot(alike, trends.language_columns(alike)).first().asDict() == {"release_year": 2020, "Thai": 1, "thai (2)": 2}


def test_a_new_file_in_a_subfolder_changes_the_fingerprint(spark, tmp_path):
    folder = tmp_path / "app_envelopes.parquet" / "day=1"
    folder.mkdir(parents=True)
    (folder / "a").write_text("x")
    before = folder_fingerprint(spark, str(tmp_path))
    (folder / "b").write_text("y")
    assert folder_fingerprint(spark, str(tmp_path)) != before


def test_rounding(spark):
    prices = spark.createDataFrame([(1, "EUR", 999)], "steam_appid long, currency string, price_final long")
    rates = spark.sql("select 'EUR' as currency, cast(1.0456 as decimal(18,12)) as rate")
    found = {r: pricing.convert_to_usd(prices, rates, r).first().price_final for r in ("exact", "truncate")}
    assert found["exact"] == 1045 and found["truncate"] in (1044, 1045)
