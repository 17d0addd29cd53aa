"""Unit cases for the operators, on small rows built here (all values are made up)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ludex.functions.dates import parse_store_date
from ludex.operators import applist, details, distribution, documents, languages, pricing, reports, stats, tables, trends, words


def rows(df, *cols):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_valid_apps_first_valid_listing_wins(spark):
    body = json.dumps({"applist": {"apps": [
        {"appid": 1, "name": ""}, {"appid": 1, "name": "A"}, {"appid": 1, "name": "B"},
        {"appid": 2, "name": None}, {"appid": 3, "name": " "}, {"appid": 4}, {"name": "no id"},
    ]}})
    env = spark.createDataFrame(
        [(0, dt.datetime(2025, 1, 1), "p0", body), (1, dt.datetime(2025, 1, 2), "p1", '{"applist": {"apps": [{"appid": 1, "name": "late"'),
         (2, dt.datetime(2025, 1, 3), "p2", '{"error": "x"}')],
        "envelope_id bigint, fetched_at timestamp, source_file string, body string",
    )
    assert sorted(rows(applist.valid_apps(env))) == [(1, "A"), (3, " ")]
    assert rows(applist.unparsed_envelopes(env), "envelope_id") == [(1,)]
    report = applist.dedup_report(applist.valid_entries(applist.app_list_entries(env)))
    assert rows(report) == [(3, 2, 1)]


def _responses(spark, items):
    schema = "response_id bigint, appid bigint, attempt int, http_status int, requested_at timestamp, landed_at timestamp, body string"
    base = dt.datetime(2025, 1, 1)
    data = [(i, appid, attempt, status, base, base + dt.timedelta(minutes=i), body) for i, (appid, attempt, status, body) in enumerate(items)]
    return spark.createDataFrame(data, schema)


def test_resolve_and_classify_statuses(spark):
    game = {"type": "game", "name": "G", "steam_appid": 10}
    items = [
        (1, 1, 429, None), (1, 2, 429, None), (1, 3, 429, None),
        (2, 1, 429, None), (2, 2, 500, ""),
        (3, 1, None, None),
        (4, 1, 429, None),
        (7, 1, 200, "null"),
        (8, 1, 200, '{"9": {}}'),
        (9, 1, 200, '{"9": {"success": false}}'),
        (11, 1, 200, json.dumps({"11": {"success": True, "data": {"type": "dlc"}}})),
        (12, 1, 200, json.dumps({"12": {"success": True, "data": {"name": "x"}}})),
        (10, 1, 200, json.dumps({"10": {"success": True, "data": game}})),
        (13, 1, 200, "<html>bad gateway"),
        (14, 1, 200, json.dumps({"14": {"success": True}})),
        (10, 2, 200, json.dumps({"10": {"success": True, "data": {"type": "game", "name": "later"}}})),
    ]
    resolved = details.resolve_attempts(_responses(spark, items))
    got = dict(rows(details.classify_responses(resolved), "appid", "status"))
    assert 4 not in got
    assert got == {
        1: "Too Many Requests - Skipped", 2: "HTTP 500", 3: "Network error", 7: "No valid data",
        8: "No valid data", 9: "Invalid App ID", 11: "Not a game (Type: dlc )", 12: "Not a game (Type: None )",
        10: "Success", 13: "Network error", 14: "No valid data",
    }
    classified = details.classify_responses(resolved)
    success = rows(classified.where("status = 'Success'"), "doc_appid", "doc_name")
    assert success == [(10, "G")]


def test_ledger_store_and_id_sets(spark):
    listed = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "appid bigint, name string")
    ledger = spark.createDataFrame([(1, "", "HTTP 500")], "appid bigint, name string, status string")
    stored = spark.createDataFrame([(2, 2, None, "{}")], "appid bigint, doc_appid bigint, landed_at timestamp, game_json string")
    assert rows(details.pending_ids(listed, details.processed_ids(ledger, stored)), "appid") == [(3,)]
    assert sorted(rows(details.missing_ids(listed, ledger), "appid")) == [(2,), (3,)]


def test_insert_if_absent_keeps_batch_repeats(spark):
    classified = spark.createDataFrame(
        [(5, "Success", 1, "{}", "b", None), (6, "Success", 2, "{}", "c", None), (7, "Success", 2, "{}", "d", None)],
        "appid bigint, status string, doc_appid bigint, game_json string, doc_name string, landed_at timestamp",
    )
    pending = classified.select("appid")
    stored = spark.createDataFrame([(1, 1, None, "{}")], "appid bigint, doc_appid bigint, landed_at timestamp, game_json string")
    assert sorted(rows(details.new_games(classified, pending, stored), "appid", "doc_appid")) == [(6, 2), (7, 2)]


@pytest.mark.parametrize("markup, audio, interface", [
    ("<strong>English</strong>, German, French, German", ["English"], ["French", "German", "German"]),
    ("English<strong>*</strong>, French<br><strong>*</strong>note", ["*"], ["English*", "French*note"]),
    (None, [], []),
    ("", [], []),
    ("English,", [], ["", "English"]),
    ("English\r\n German , <b\n>x", [], ["<b\n>x", "English\r\n German"]),
])
def test_parse_languages(spark, markup, audio, interface):
    df = spark.createDataFrame([(markup,)], "m string")
    out = df.select(documents.parse_languages("m").alias("p")).first()["p"]
    assert out["full_audio_languages"] == audio
    assert out["interface_languages"] == interface


def test_split_remap_and_audit_languages(spark):
    info = spark.createDataFrame([(1, 0, "English\r\n French\n"), (1, 1, None), (2, 0, "İngilizce")], "steam_appid bigint, pos int, interface_languages string")
    split = languages.split_multiline_languages(info)
    assert sorted(rows(split), key=str) == sorted([(1, 0, 0, "English"), (1, 0, 1, "French"), (1, 0, 2, ""), (1, 1, 0, None), (2, 0, 0, "İngilizce")], key=str)
    names = spark.createDataFrame([("English",), ("French",)], "language string")
    aliases = spark.createDataFrame([("İngilizce", "English")], "alias string, language string")
    assert sorted(rows(languages.invalid_languages(split, names), "supported_language")) == [("",), ("İngilizce",)]
    remapped = languages.remap_languages(split, aliases)
    assert remapped.count() == split.count()
    assert rows(languages.invalid_languages(remapped, names), "supported_language") == [("",)]


def test_store_dates(spark):
    df = spark.createDataFrame([("Mar 5, 2019",), ("5 Mar, 2019",), ("March 5, 2019",), ("Feb 30, 2019",), ("mar  05,\t2019",), ("Coming soon",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_store_date("d")).collect()]
    assert got == [dt.date(2019, 3, 5), None, None, None, dt.date(2019, 3, 5), None, None]


GAME_SCHEMA = (
    "steam_appid bigint, type string, name string, about_the_game string, is_free boolean, supported_languages string, "
    "developers array<string>, publishers array<string>, "
    "price_overview struct<currency:string,discount_percent:bigint,initial:bigint,final:bigint>, "
    "categories array<struct<id:bigint,description:string>>, genres array<struct<id:string,description:string>>, "
    "recommendations struct<total:bigint>, release_date struct<coming_soon:boolean,date:string>, "
    "ratings struct<esrb:struct<rating:string,descriptors:string>,pegi:struct<rating:string>>, content_descriptors string"
)


def test_prune_documents_reads_mixed_shapes(spark):
    doc = {"steam_appid": 5, "type": "game", "developers": "Solo", "publishers": ["P"], "genres": [{"id": 1}, {"id": "2"}],
           "content_descriptors": {"ids": [1], "notes": None}, "extra": 1}
    stored = spark.createDataFrame([(9, 5, None, json.dumps(doc))], "appid bigint, doc_appid bigint, landed_at timestamp, game_json string")
    row = documents.prune_documents(stored).first()
    assert row["appid"] == 9 and row["developers"] is None and row["publishers"] == ["P"]
    assert [g["id"] for g in row["genres"]] == ["1", "2"]
    assert json.loads(row["content_descriptors"]) == {"ids": [1], "notes": None}
    assert row["price_overview"] is None and "extra" not in row.asDict()


def test_normalised_tables(spark):
    games = spark.createDataFrame([
        (1, "game", None, None, None, None, ["A", "B"], [], None,
         [(1, "c1"), (2, "c2"), (0, "c0")], [("10", "g10"), ("20", "g20")], (7,), (None, "Mar 5, 2019"), None, None),
        (2, "game", "N", "t", True, "English", None, ["P"], ("EUR", None, 1000, 900),
         [(1, "c1")], None, None, None, (("e", "d\r\nx"), None), None),
    ], GAME_SCHEMA)
    assert sorted(rows(tables.overall_info(games), "steam_appid", "name", "release_date", "coming_soon", "developers", "publishers")) == [
        (1, "N/A", dt.date(2019, 3, 5), False, "A, B", ""), (2, "N", None, False, "N/A", "P")]
    assert sorted(rows(tables.pricing_info(games))) == [(1, False, "N/A", 0, None, None), (2, True, "EUR", 0, 1000, 900)]
    assert rows(tables.gametype_info(games), "steam_appid", "category_id", "genre_id", "total_recommendations") == [(1, 1, 20, 7), (1, 2, 20, 7)]
    assert tables.gametype_info(games, genres="all").count() == 4
    assert sorted(rows(tables.content_info(games))) == [(1, None, None, None), (2, "e", "d\r\nx", None)]
    assert rows(tables.language_info(games)) == [(2, 0, "English")]


def test_conversion_and_revenue(spark):
    prices = spark.createDataFrame(
        [(1, "EUR", 1000), (2, "JPY", 100000), (3, "EUR", 0), (4, "TRY", 500), (5, "USD", 999), (6, "EUR", 1845), (7, "EUR", None),
         (8, "GBP", 1999)],
        "steam_appid bigint, currency string, price_final bigint",
    )
    rates = spark.createDataFrame([("EUR", "1.0840"), ("JPY", "0.006760"), ("GBP", "1.0")], "currency string, rate string").select(
        "currency", F.col("rate").cast("decimal(18,12)").alias("rate"))
    out = dict((r[0], (r[1], r[2])) for r in rows(pricing.convert_to_usd(prices, rates)))
    assert out == {1: ("USD", 1084), 2: ("USD", 676), 3: ("EUR", 0), 4: ("TRY", 500), 5: ("USD", 999), 6: ("USD", 2000),
                   7: ("EUR", None), 8: ("USD", 1999)}
    twice = pricing.convert_to_usd(pricing.convert_to_usd(prices, rates), rates)
    assert sorted(rows(twice)) == sorted(rows(pricing.convert_to_usd(prices, rates)))
    truncated = dict((r[0], r[2]) for r in rows(pricing.convert_to_usd(prices, rates, rounding="truncate")))
    assert truncated[8] == 1998
    pricing_table = prices.select("steam_appid", "currency", F.col("price_final").alias("final_price"))
    report = sorted(rows(pricing.conversion_outcomes(pricing_table, rates)))
    assert report == [("EUR", "converted", 2), ("EUR", "non_positive", 1), ("GBP", "converted", 1), ("JPY", "converted", 1),
                      ("TRY", "no_rate", 1), ("USD", "already_usd", 1)]


def test_owners_and_ratio(spark):
    st = spark.createDataFrame(
        [(1, "20,000 .. 50,000", 10, 0), (2, "5000", 0, 0), (3, "many", None, 3), (4, None, 3, 1)],
        "steam_appid bigint, owners string, positive bigint, negative bigint",
    )
    est = {r[0]: r[1:] for r in rows(stats.owners_estimate(st, "mid"))}
    assert est == {1: (20000, 50000, 35000), 2: (5000, 5000, 5000), 3: (None, None, None), 4: (None, None, None)}
    assert rows(stats.owners_estimate(st, "high").where("steam_appid = 1"), "owners_estimate") == [(50000,)]
    ratio = {r[0]: r[3] for r in rows(stats.positive_ratio(st))}
    assert ratio == {1: 1.0, 2: None, 3: None, 4: 0.75}


def test_stats_rows_first_qualifying_response(spark):
    schema = "response_id bigint, steam_appid bigint, http_status int, fetched_at timestamp, body string"
    t = dt.datetime(2025, 2, 1)
    resp = spark.createDataFrame([
        (1, 1, 200, t, "{}"), (2, 1, 200, t + dt.timedelta(1), '{"ccu": 3}'), (3, 1, 200, t + dt.timedelta(2), '{"ccu": 4}'),
        (4, 2, 500, t, ""), (5, 2, None, t, None),
        (6, 3, 200, t, '{"positive": "12", "negative": 1.5, "owners": 20000, "tags": []}'),
        (7, 4, 200, t, '{"owners": "0 .. 20,000", "tags": {"Indie": 5}}'),
        (8, 9, 200, t, '{"ccu": 1}'),
    ], schema)
    worklist = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "d2")], "steam_appid bigint, name string")
    got = {r["steam_appid"]: r for r in stats.stats_rows(resp, worklist).collect()}
    assert sorted(got) == [1, 3, 4]
    assert got[1]["ccu"] == 3 and got[1]["positive"] is None
    assert got[3]["positive"] == 12 and got[3]["negative"] is None and got[3]["owners"] is None and got[3]["tags"] == {}
    assert got[4]["owners"] == "0 .. 20,000" and got[4]["tags"] == {"Indie": 5}
    pending = rows(stats.stats_pending(worklist, stats.stats_rows(resp, worklist)))
    assert pending == [(2, "b")]
    tag_rows = sorted(rows(reports.build_tags(stats.stats_rows(resp, worklist))), key=str)
    assert tag_rows == sorted([(1, None, None), (3, None, None), (4, "Indie", 5)], key=str)


def test_title_words_and_clouds(spark):
    names = spark.createDataFrame([("The Game",), ("THE  game",), ("the Game:",), (None,)], "name string")
    counts = dict(rows(words.title_word_counts(names, ["the"])))
    assert counts == {"Game": 1, "THE": 1, "game": 1, "Game:": 1}
    texts = spark.createDataFrame([("Cards card's CARD 1999 class classes",), ("glass's games",)], "t string")
    weights = {r[0]: (r[1], r[2]) for r in rows(words.cloud_weights(texts, "t"))}
    assert weights == {"card": (3, 1.0), "class": (1, 1 / 3), "classes": (1, 1 / 3), "glass": (1, 1 / 3), "games": (1, 1 / 3)}


def test_histogram_edges_and_constant_input(spark):
    vals = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (9.0,), (None,)], "x double")
    hist = rows(distribution.equal_width_histogram(vals, "x", 4))
    assert hist == [(0, 1.0, 3.0, 3), (1, 3.0, 5.0, 0), (2, 5.0, 7.0, 0), (3, 7.0, 9.0, 1)]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r[3] for r in rows(distribution.equal_width_histogram(const, "x", 4))] == [0, 0, 2, 0]
    assert distribution.equal_width_histogram(vals.where("x > 100"), "x", 4).count() == 0


def test_exact_order_statistics(spark):
    vals = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    d = distribution.describe(vals, "x").first()
    assert (d["count"], d["min"], d["max"], d["mean"]) == (4, 1.0, 10.0, 4.0)
    assert (d["q25"], d["q50"], d["q75"]) == pytest.approx((1.75, 2.5, 4.75))
    assert d["std"] == pytest.approx(4.0825, abs=1e-4)
    prices = spark.createDataFrame([(0.0,), (10.0,), (290.0,), (None,)], "x double")
    s = distribution.mean_median(prices, "x").first()
    assert (s["n"], s["mean"], s["median"]) == (3, 100.0, 10.0)
    empty = distribution.mean_median(prices.where("x > 1000"), "x").first()
    assert (empty["n"], empty["mean"], empty["median"]) == (0, None, None)


def test_rankings(spark):
    overall = spark.createDataFrame(
        [(1, "a", 3000, 1, 0.9), (2, "b", 3001, 0, 1.0), (3, "c", 10, 5, None)],
        "steam_appid bigint, name string, positive bigint, negative bigint, positive_ratio double",
    )
    assert rows(reports.highest_rated(overall), "steam_appid") == [(2,)]
    assert rows(reports.most_loved(overall), "rank", "steam_appid") == [(1, 1), (2, 3)]
    freq = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "tag string, count bigint")
    assert rows(reports.top_tags(freq, 2)) == [(1, "a", 2), (2, "b", 2)]
    assert rows(reports.rarest_tags(freq, 2)) == [(1, "c", 1), (2, "b", 2)]


def test_language_trend(spark):
    overall = spark.createDataFrame(
        [(1, dt.date(2009, 12, 31), False), (2, dt.date(2010, 1, 1), False), (3, dt.date(2024, 12, 31), False),
         (4, dt.date(2025, 1, 1), False), (5, dt.date(2020, 5, 1), True)],
        "steam_appid bigint, release_date date, coming_soon boolean",
    )
    langs = spark.createDataFrame([(i, 0, 0, "Thai") for i in range(1, 6)] + [(2, 1, 0, None)], "steam_appid bigint, pos int, piece int, supported_language string")
    released = trends.released_game_languages(overall, langs, ["English"])
    assert sorted(rows(released, "steam_appid")) == [(2,), (2,), (3,)]
    counts = spark.createDataFrame(
        [(2020, "Thai", 1), (2021, "Thai", 1), (2020, "Korean", 50)], "release_year int, supported_language string, game_count bigint")
    assert rows(trends.top_languages(counts, 1), "supported_language") == [("Thai",)]
    assert rows(trends.top_languages(counts, 1, "games"), "supported_language") == [("Korean",)]
    top = trends.top_languages(counts, 2)
    ends = sorted(rows(trends.trend_endpoints(trends.keep_top_languages(counts, top), top)))
    assert ends == [(2021, "Korean", 0), (2021, "Thai", 1)]
    pivot = trends.language_year_pivot(counts, ["Thai", "Korean"])
    assert rows(pivot) == [(2020, 1, 50), (2021, 1, 0)]


def test_dropping_languages_after_counting_equals_counting_without_them(spark):
    overall = spark.createDataFrame(
        [(1, dt.date(2015, 3, 1), False), (2, dt.date(2016, 1, 1), False), (3, dt.date(2016, 7, 1), False)],
        "steam_appid bigint, release_date date, coming_soon boolean",
    )
    langs = spark.createDataFrame(
        [(1, 0, 0, "English"), (1, 1, 0, "Thai"), (1, 2, 0, "Thai"), (2, 0, 0, None), (2, 1, 0, "French"),
         (2, 2, 0, "Korean"), (3, 0, 0, ""), (3, 1, 0, "Korean")],
        "steam_appid bigint, pos int, piece int, supported_language string",
    )
    common = trends.COMMON_LANGUAGES
    direct = trends.language_year_counts(trends.released_game_languages(overall, langs, common))
    dropped = trends.drop_languages(trends.language_year_counts(trends.released_game_languages(overall, langs)), common)
    assert sorted(rows(dropped)) == sorted(rows(direct)) == [(2015, "Thai", 2), (2016, "", 1), (2016, "Korean", 2)]


def test_dense_index_follows_global_order(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("k"))
    numbered = documents.number_arrivals(df, ["k"], "seq", 1000)
    got = rows(numbered, "k", "seq", "chunk")
    assert sorted(got) == [(k, k, k // 1000) for k in range(5000)]


def test_duplicate_checks(spark):
    coll = spark.createDataFrame([(1, 5), (1, 2), (2, 3), (None, 4), (None, 6)], "steam_appid bigint, ingest_seq bigint")
    assert rows(documents.duplicate_keys(coll)) == [(1, 2)]
    assert rows(documents.duplicate_groups(coll)) == [(1, 2, [2, 5], 1)]
    first = documents.first_document_per_game(coll)
    assert sorted(rows(first)) == [(1, 2), (2, 3)]
    assert documents.duplicate_keys(first).count() == 0


def test_flatten_grouped_documents(spark):
    files = spark.createDataFrame([('{"z":[{"i":1},{"i":2}],"m":5,"a":[{"i":3}]}', "f")], "value string, source string")
    docs = documents.flatten_grouped_documents(files)
    assert [json.loads(r[0])["i"] for r in rows(docs.orderBy("position"), "document")] == [1, 2, 3]


def test_null_counts(spark):
    t = spark.createDataFrame([(1, None, None), (None, "a", 2)], "steam_appid bigint, tag string, votes bigint")
    assert sorted(rows(reports.null_counts(t))) == [("steam_appid", 1), ("tag", 1), ("votes", 1)]


@pytest.mark.parametrize("markup, audio, interface", [
    ("English<strong>*</strong>, French, German<strong>*</strong><br><strong>*</strong>voice-over available",
     ["English", "German"], ["English", "French", "German"]),
    ("<strong>English</strong>, Thai", ["English"], ["English", "Thai"]),
    ("English\r\nGerman, ,English", [], ["English", "English\r\nGerman"]),
    (None, [], []),
])
def test_parse_languages_with_markers(spark, markup, audio, interface):
    df = spark.createDataFrame([(markup,)], "m string")
    out = df.select(documents.parse_languages_marked("m").alias("p")).first()["p"]
    assert out["full_audio_languages"] == audio
    assert out["interface_languages"] == interface


def test_status_summary(spark):
    ledger = spark.createDataFrame([(1, "", "HTTP 500"), (2, "a", "Success"), (3, "b", "Success"), (4, "", "Success")],
                                   "appid bigint, name string, status string")
    assert sorted(rows(details.status_summary(ledger))) == [("HTTP 500", 1, 25.0), ("Success", 3, 75.0)]


def test_pivot_keeps_awkward_language_names(spark):
    counts = spark.createDataFrame(
        [(2020, "a.b", 1), (2021, "x`y", 2), (2021, "a.b", 3)], "release_year int, supported_language string, game_count bigint")
    pivot = trends.language_year_pivot(counts, ["a.b", "x`y"])
    assert pivot.columns == ["release_year", "a.b", "x`y"]
    assert rows(pivot) == [(2020, 1, 0), (2021, 3, 2)]
