"""Spark queries against the row-by-row Python version of the pipeline, on the landed tables."""

import pytest

import brute_force as bf
from compare import plain_rows, spark_rows
from ludex.plans import queries as q

FOLDERS = ["odd", "sf001"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def check(df, expected):
    got, want = spark_rows(df), plain_rows(expected)
    assert got == want, (sorted(got - want, key=str)[:3], sorted(want - got, key=str)[:3])


def test_app_list(spark, folder):
    check(q.app_list_ingest(spark, folder), bf.valid_apps(folder).items())


def test_ledger_and_store(spark, folder):
    ledger, stored = bf.detail_run(folder)
    check(q.detail_ledger_build(spark, folder), ledger)
    check(q.detail_games_store(spark, folder).select("appid", "doc_appid", "landed_at"), [s[:3] for s in stored])


def test_normalised_tables(spark, folder):
    g = bf.games(folder)
    check(q.overall_info_table(spark, folder), bf.overall_info(g))
    check(q.pricing_info_table(spark, folder), bf.pricing_info(g))
    check(q.gametype_info_table(spark, folder), bf.gametype_info(g))
    check(q.language_info_table(spark, folder), bf.language_info(g))
    check(q.content_info_table(spark, folder), bf.content_info(g))


def test_stats(spark, folder):
    rows = bf.stats_rows(folder)
    expected = [(sid, s["positive"], s["negative"], s["owners"], s["median_forever"], s["median_2weeks"], s["ccu"], s["tags"])
                for sid, s in rows.items()]
    check(q.stats_ingest(spark, folder), expected)


def test_overall_and_report_tables(spark, folder):
    check(q.overall_table_build(spark, folder), bf.overall(folder))
    check(q.tags_table_build(spark, folder), bf.tags_table(folder))
    check(q.languages_table_build(spark, folder), bf.languages_table(folder))
    check(q.language_alias_remap(spark, folder), bf.languages_table(folder, remap=True))


def test_reports(spark, folder):
    check(q.title_word_counts(spark, folder), bf.title_word_counts(folder).items())
    check(q.tag_frequency(spark, folder), bf.tag_frequency(folder).items())
    check(q.language_year_counts(spark, folder), bf.language_year_counts(folder))
    check(q.top_uncommon_languages(spark, folder), bf.top_uncommon(folder))


def test_word_clouds(spark, folder):
    check(q.tag_cloud_weights(spark, folder), bf.cloud_weights(bf.tag_texts(folder)))
    check(q.title_cloud_weights(spark, folder), bf.cloud_weights(bf.title_texts(folder), ["playtest", "game"]))


def _overall(folder):
    cols = ["steam_appid", "name", "release_date", "coming_soon", "is_free", "currency", "price_final", "owners",
            "positive", "negative", "positive_ratio", "price_usd", "revenue"]
    return [dict(zip(cols, r)) for r in bf.overall(folder)]


def _histogram(values, n):
    import numpy as np

    if not values:
        return []
    counts, edges = np.histogram(np.array(values, dtype=float), bins=n)
    lo, hi = edges[0], edges[-1]
    width = (hi - lo) / n
    return [(b, lo + b * width, lo + b * width + width, int(c)) for b, c in enumerate(counts)]


def test_distributions(spark, folder):
    import numpy as np

    rows = _overall(folder)
    paid200 = [r["price_usd"] for r in rows if r["is_free"] is False and r["price_usd"] is not None and 0 < r["price_usd"] <= 200]
    paid50 = [r["price_usd"] for r in rows if r["is_free"] is False and r["price_usd"] is not None and 0 < r["price_usd"] <= 50]
    pct = [r["positive_ratio"] * 100 for r in rows if r["negative"] is not None and r["negative"] > 0 and r["positive_ratio"] is not None]
    check(q.price_histogram_200(spark, folder), _histogram(paid200, 200))
    check(q.price_histogram_50(spark, folder), _histogram(paid50, 50))
    check(q.rating_histogram(spark, folder), _histogram(pct, 100))
    nonfree = [r["price_usd"] for r in rows if r["is_free"] is False and r["price_usd"] is not None]
    check(q.price_summary(spark, folder), [(len(nonfree), float(np.mean(nonfree)), float(np.median(nonfree)))])
    check(q.rating_summary(spark, folder), [(round(float(np.mean(pct)), 2), round(float(np.median(pct)), 2))])
    a = np.array(pct)
    check(q.rating_describe(spark, folder), [(len(a), float(a.mean()), float(a.std(ddof=1)), float(a.min()),
                                              *[float(np.percentile(a, p)) for p in (25, 50, 75)], float(a.max()))])


def test_rankings(spark, folder):
    rows = _overall(folder)

    def top(filtered, key, k, cols):
        ranked = sorted(filtered, key=key)[:k]
        return [(i + 1, *[r[c] for c in cols]) for i, r in enumerate(ranked)]

    by_revenue = top(rows, lambda r: (r["revenue"] is None, -(r["revenue"] or 0), r["steam_appid"]), 50,
                     ["steam_appid", "name", "owners", "price_usd", "revenue"])
    check(q.top_revenue_games(spark, folder), [(*r[:5], None if r[5] is None else r[5] / 1e6) for r in by_revenue])
    check(q.most_expensive_games(spark, folder), top(rows, lambda r: (r["price_usd"] is None, -(r["price_usd"] or 0), r["steam_appid"]), 10,
                                                     ["steam_appid", "name", "price_usd"]))
    cols = ["steam_appid", "name", "positive", "negative", "positive_ratio"]
    rated = [r for r in rows if r["positive"] is not None and r["positive"] > 3000]
    check(q.highest_rated_games(spark, folder), top(rated, lambda r: (r["positive_ratio"] is None, -(r["positive_ratio"] or 0), r["steam_appid"]), 25, cols))
    loved = [r for r in rows if r["negative"] is not None and r["negative"] > 0]
    check(q.most_loved_games(spark, folder), top(loved, lambda r: (-r["positive"], r["steam_appid"]), 25, cols))


def test_reconciliation(spark, folder):
    listed = bf.valid_apps(folder)
    ledger, stored = bf.detail_run(folder)
    prior = set(bf.load(folder, "prior_ledger").appid)
    ledgered = prior | {r[0] for r in ledger}
    processed = ledgered | {s[1] for s in stored if s[1] is not None}
    check(q.pending_detail_ids(spark, folder), [(a, n) for a, n in listed.items() if a not in processed])
    check(q.missing_detail_ids(spark, folder), [(a, n) for a, n in listed.items() if a not in ledgered])
    rows = len(bf.load(folder, "prior_ledger")) + len(ledger)
    check(q.detail_ingest_progress(spark, folder), [(len(stored), rows, len(listed), round(100 * rows / len(listed), 2))])


def test_collection_and_duplicates(spark, folder):
    check(q.load_document_collection(spark, folder), bf.collection(folder))
    check(q.duplicate_game_groups(spark, folder), bf.duplicate_groups(folder))
    check(q.duplicate_game_keys(spark, folder), [(sid, n) for sid, n, _docs, _d in bf.duplicate_groups(folder)])


def test_documents(spark, folder):
    check(q.parse_supported_languages(spark, folder), bf.parsed_languages(folder))
    _, stored = bf.detail_run(folder)
    flat = ["steam_appid", "type", "name", "is_free", "supported_languages", "developers", "publishers"]
    expected = [(appid, *[bf.prune(data)[c] for c in flat]) for appid, _d, _l, data in stored]
    check(q.prune_game_documents(spark, folder).select("appid", *flat), expected)
    genre_ids = [(appid, None if bf.prune(data)["genres"] is None else [g and g["id"] for g in bf.prune(data)["genres"]])
                 for appid, _d, _l, data in stored]
    check(q.prune_game_documents(spark, folder).selectExpr("appid", "transform(genres, g -> g.id)"), genre_ids)


def test_more_tables_and_reports(spark, folder):
    g = bf.games(folder)
    check(q.gametype_info_all_genres(spark, folder), bf.gametype_all(g))
    check(q.invalid_language_report(spark, folder), bf.invalid_languages(folder))
    langs = {r[3] for r in bf.languages_table(folder, remap=True) if r[3] is not None}
    check(q.distinct_language_count(spark, folder), [(len(langs),)])
    freq = bf.tag_frequency(folder)
    by_tag_desc = sorted(freq.items(), key=lambda kv: kv[0], reverse=True)
    rarest = sorted(by_tag_desc, key=lambda kv: kv[1])[:25]
    check(q.rarest_tags(spark, folder), [(i + 1, t, n) for i, (t, n) in enumerate(rarest)])
    words = sorted(bf.title_word_counts(folder).items(), key=lambda kv: (-kv[1], kv[0]))[:25]
    check(q.top_title_words(spark, folder), [(i + 1, w, n) for i, (w, n) in enumerate(words)])
    stats = bf.stats_rows(folder)
    _, stored = bf.detail_run(folder)
    first = {}
    for appid, _d, landed, data in sorted(stored, key=lambda s: (s[2], s[0])):
        doc = bf.prune(data)
        if doc["steam_appid"] is not None and doc["steam_appid"] not in first:
            first[doc["steam_appid"]] = doc["name"]
    merged = []
    for sid, name in first.items():
        s = stats.get(sid, {})
        merged.append((sid, name, s.get("positive"), s.get("negative"), s.get("owners"), s.get("median_forever"),
                       s.get("median_2weeks"), s.get("ccu"), s.get("tags")))
    check(q.stats_merge(spark, folder), merged)
