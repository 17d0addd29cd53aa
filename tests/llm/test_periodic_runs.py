"""Repeated passages against a search that tries every period."""

import random

import pytest

from ludex.llm.periodic_runs import collapse_runs, runs_of_texts


def brute_force(words, least_length, least_exponent):
    """For each period, the stretches in which every word equals the one a period later."""
    smallest = {}
    for period in range(1, len(words) // least_exponent + 1):
        start = 0
        for i in range(len(words)):
            if i + period >= len(words) or words[i] != words[i + period]:
                end = min(i + period, len(words))
                if end - start >= max(least_length, least_exponent * period):
                    smallest.setdefault((start, end), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def looped(draw, length, kinds):
    """Random words that fall into a loop somewhere and leave it again."""
    words = [b"%d" % draw.randrange(kinds) for _ in range(length)]
    start, period = draw.randrange(length + 1), draw.randint(1, 9)
    for i in range(start + period, length):
        words[i] = words[i - period]
    return words + [b"%d" % draw.randrange(kinds) for _ in range(draw.randrange(12))]


@pytest.mark.parametrize("least_length, least_exponent", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_brute_force(least_length, least_exponent):
    draw = random.Random(least_length)
    for _ in range(400):
        texts = [looped(draw, draw.randrange(60), draw.choice([1, 2, 3, 6])) for _ in range(draw.randint(1, 5))]
        want = [brute_force(t, least_length, least_exponent) for t in texts]
        assert runs_of_texts(texts, least_length, least_exponent) == want


def test_very_long_loops():
    assert runs_of_texts([[b"a"] * 200_000, [b"b"], [b"x", b"y", b"z"] * 50_000 + [b"x"]]) == [[(0, 200_000, 1)], [], [(0, 150_001, 3)]]


def test_rows_keep_their_columns(spark):
    rows = [(1, "so  so so\tso so so\nit ends", 7, "a"), (1, None, None, None), (2, " \n ", 1, "b"), (3, "né né né né né", 2, "c"), (None, "a A a A a A a A", 3, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, start string")
    found = {(r.doc_id, r.start): (r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()}
    assert found == {
        (1, "a"): ("so it ends", [(0, 6, 1)]), (1, None): ("", []), (2, "b"): ("", []), (3, "c"): ("né né né né né", []),
        (None, "d"): ("a A", [(0, 8, 2)]),
    }
    assert collapse_runs(docs.limit(0)).collect() == []
