"""Alias suggestions, tag bundles and text search against plain Python that compares everything with everything."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import brute_force as bf
from compare import plain_rows, spark_rows
from ludex.operators.aliases import nearest_names
from ludex.operators.bundles import tag_bundles
from ludex.operators.text_search import search_texts
from ludex.plans import queries as q


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(name, valid):
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    distance, best = min(((edits(lower(name), lower(v)), v) for v in valid), default=(1, None))
    return (best, distance) if distance * 3 <= len(name) else (None, None)


def test_suggestions_for_landed_names(spark, folder):
    valid = list(bf.load(folder, "language_names").language)
    names = Counter(r[-1] for r in bf.invalid_languages(folder))
    want = [(name, count, *nearest(name, valid)) for name, count in names.items()]
    assert sum(w[2] is not None for w in want) > 0
    assert spark_rows(q.suggest_language_aliases(spark, folder)) == plain_rows(want)


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("aAbé🙂", k=draw.randrange(14)))
    valid = sorted({word() for _ in range(150)} | {"Aaaaaa", "aaaaaaaa"})
    names = sorted({word() for _ in range(500)} | {"", "aaaaaaa", "a" * 3000})
    got = nearest_names(spark.createDataFrame([(n, 1) for n in names], "name string, n int"), spark.createDataFrame([(v,) for v in valid], "language string"))
    assert spark_rows(got) == plain_rows([(n, 1, *nearest(n, valid)) for n in names])
    nothing = nearest_names(spark.createDataFrame([("abc",)], "name string"), spark.createDataFrame([], "language string"))
    assert list(map(tuple, nothing.collect())) == [("abc", None, None)]


def bundles(baskets, min_share, min_games):
    counts = Counter(c for tags in baskets for size in range(1, len(tags) + 1) for c in combinations(sorted(tags), size))
    total = len(baskets)
    for tags, games in counts.items():
        if len(tags) > 1 and games >= min_games and games >= min_share * total:
            yield tags, games, games / total, games / total / math.prod(counts[t,] / total for t in tags)


def test_bundles_equal_counting_all_sets(spark):
    draw = random.Random(5)
    games = [sorted({draw.choice("abcdefgHIJ") for _ in range(draw.randrange(7))}) for _ in range(300)]
    rows = [(i, t) for i, tags in enumerate(games) for t in (tags or [None])] + [(0, t) for t in games[0]]
    tags = spark.createDataFrame(rows, "steam_appid int, tag string").repartition(6)
    for min_share, min_games in ((0.01, 2), (0.1, 2), (0.0, 5)):
        want = plain_rows(bundles([g for g in games if g], min_share, min_games))
        assert want and spark_rows(tag_bundles(tags, min_share, min_games)) == want
    assert tag_bundles(tags.where("tag is null")).collect() == []


def test_bundles_of_landed_tags(spark, folder):
    carried = defaultdict(set)
    for game, tag, _ in bf.tags_table(folder):
        if tag is not None:
            carried[game].add(tag)
    got = {tuple(r.tags): r for r in q.tag_bundles(spark, folder).collect()}
    total = len(carried)
    for tags, row in got.items():
        games = sum(carried[g].issuperset(tags) for g in carried)
        assert row.games == games >= max(2, 0.01 * total) and list(tags) == sorted(tags)
    pairs = Counter(p for tags in carried.values() for p in combinations(sorted(tags), 2))
    assert {p for p, n in pairs.items() if n >= max(2, 0.01 * total)} == {t for t in got if len(t) == 2}


def words_of(text):
    """Runs of letters and decimal digits."""
    plain = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
    return plain.split(" ")


def ranked(texts, searches, k=10):
    said = {i: Counter(w.lower() for w in words_of(re.sub("<[^>]*>", " ", t)) if w) for i, t in texts}
    mean = sum(sum(c.values()) for c in said.values()) / max(len(said), 1)
    holders = Counter(w for c in said.values() for w in c)
    for search in set(searches):
        scores = {}
        for i, c in said.items():
            score = sum(
                math.log(1 + (len(said) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean)
                for w in {w.lower() for w in words_of(search) if w} if c[w]
            )
            if score > 0:
                scores[i] = round(score, 6)
        for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:k], 1):
            yield search, rank, i, scores[i]


def test_search_of_landed_descriptions(spark, folder):
    texts = [(r[0], "" if r[5] == "N/A" else r[5]) for r in bf.overall_info(bf.games(folder))]
    tags = [t for _, t, _ in bf.tags_table(folder) if t is not None]
    assert spark_rows(q.game_text_search(spark, folder)) == plain_rows(ranked(texts, tags))


def test_search_of_odd_texts(spark):
    texts = [(1, ""), (2, "<b>Tank</b>tank TANK-war"), (3, "war " * 5000), (4, "Été 2025²"), (5, "tank < war > peace"), (6, "tank"), (7, "tank")]
    searches = ["Tank", "tank WAR", "été", "2025", "", "...", "none"]
    got = search_texts(spark.createDataFrame(texts, "id int, text string"), spark.createDataFrame([(s,) for s in [*searches, None, "Tank"]], "s string"), "id", "text", "s", 3)
    assert spark_rows(got) == plain_rows(ranked(texts, searches, 3))
    assert search_texts(spark.createDataFrame([], "id int, text string"), spark.createDataFrame([("a",)], "s string"), "id", "text", "s").collect() == []
