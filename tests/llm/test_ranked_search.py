"""Ranked documents against scores of every document worked out in plain Python."""

import math
import random
import re
from collections import Counter

from ludex.llm.ranked_search import build_index, search_index

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text):
    return Counter(TERM.findall((text or "").translate(UPPER)))


def brute_force(documents, searches, k):
    docs = {i: c for i, text in documents if (c := terms(text))}
    count, words = len(docs), sum(sum(c.values()) for c in docs.values())
    holders = Counter(w for c in docs.values() for w in c)
    for item, text in searches:
        scores = Counter()
        for word, times in terms(text).items():
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[word] + 1)))
            for i, c in docs.items():
                m = 100 - 25 + (25 * sum(c.values()) * count) // words
                scores[i] += times * weight * ((1_000_000_000 * c[word]) // (1000 * c[word] + 12 * m))
        found = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(found, 1))


def documents(count):
    draw = random.Random(3)
    words = ["tree", "Tree", "ÉTÉ", "été", "x1", "the", "the", "the", "日本", "a_b", "don't", "rare"] + [f"w{i}" for i in range(40)]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.choice([1, 5, 20, 200]))) for _ in range(count)]
    return list(enumerate([None, "", " .,!", "the " * 50_000, *texts, *texts[:20]]))


def test_ranks_equal_brute_force(spark, tmp_path):
    docs = documents(300)
    searches = [(1, "the tree"), (2, "THE the été ÉTÉ w1 w2 w2"), (3, None), (4, "unknown"), (5, "日本 x1"), (None, "w7 a b"), (6, "w3 " * 30 + "w4")]
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id bigint, text string, n int, terms string").repartition(7)
    # few postings for each shard, so that there are several
    build_index(rows, str(tmp_path / "index"), shard_postings=1000)
    asked = spark.createDataFrame(searches + searches[:2], "item_id bigint, text string")
    for k in (1, 20, 1000):
        got = search_index(spark, str(tmp_path / "index"), asked, k)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(docs, searches, k), key=str)


def test_parts_of_documents_and_empty_tables(spark, tmp_path):
    rows = [(1, "apple pie"), (1, "apple"), (2, "apple pie"), (None, "apple"), (3, "sea"), (4, "sky"), (5, "sun")]
    build_index(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "index"))
    asked = spark.createDataFrame([(1, "apple"), (1, "pie")], "item_id int, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search_index(spark, str(tmp_path / "index"), asked).collect()] == [(1, 1, 1), (1, 2, 2)]
    assert search_index(spark, str(tmp_path / "index"), asked.limit(0)).collect() == []
    build_index(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "none"))
    assert search_index(spark, str(tmp_path / "none"), asked).collect() == []
