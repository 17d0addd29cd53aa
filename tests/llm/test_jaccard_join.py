"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest

from ludex.llm.jaccard_join import near_duplicate_groups


def brute_force(rows, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def rows(seed):
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = prose(40)
    texts = [" ".join(prose(rng.randrange(1, 90)) + shared * (rng.random() < 0.5)) for _ in range(60)]
    for n in (30, 60, 200):  # chains of copies of copies, near the threshold
        base = prose(n)
        for _ in range(40):
            texts.append(edited(rng, base, rng.randrange(0, max(2, n // 25))))
            base = texts[-1].split() if rng.random() < 0.3 else base
    texts += [None, "", " \n\t", "a b c", "A  b\nC", "a b", "one two three four five", "ONE two three four five", "é ü " * 9]
    texts += [texts[70]] * 25
    out = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    return [*out, (None, texts[70]), out[3], out[3]]


@pytest.mark.parametrize("cell_shingles", [2_000_000, 4_000])
def test_groups_equal_those_of_all_pairs(spark, cell_shingles):
    data = rows(1)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in data], "doc_id long, text string, key int, cell string")
    found = near_duplicate_groups(docs.repartition(5), cell_shingles=cell_shingles).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(data)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
