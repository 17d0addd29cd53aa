"""Vantage-point search against all inner products."""

import numpy as np
import pytest

from ludex.llm.neighbours import VantagePointTree, nearest, usable


def table(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.2).tolist() for i in range(700)]
    rows = list(enumerate(vectors)) + [(1000 + i, vectors[3]) for i in range(60)] + [(2, vectors[2])]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [1.0] * 7 + [None]), (2004, [float("nan")] * 8), (2005, [float("inf")] * 8), (None, [1.0] * 8), (2006, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, score string")
    return rows, frame


@pytest.mark.parametrize("shard, part", [(8_192, 16_384), (100, 10)])
def test_exact_with_factor_one(spark, shard, part):
    rows, frame = table(spark)
    vectors = usable(frame)
    found = {}
    for r in nearest(vectors, vectors.where("id % 20 = 0"), k=20, shard=shard, part=part).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    known = dict(rows)
    assert found.keys() == {i for i in known if i % 20 == 0}
    for q, got in found.items():
        scores = {i: float(np.einsum("i,i->", np.array(known[q]), np.array(v))) for i, v in known.items() if i != q}
        want = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        got.sort()
        assert [v for _, v, _ in got] == want and [r for r, _, _ in got] == list(range(1, 21))
        assert all(abs(s - scores[v]) < 1e-12 for _, v, s in got)


@pytest.mark.parametrize("factor", [1.0, 1.5])
def test_relaxed_pruning_keeps_most_neighbours(factor):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 6000)] + 0.3 * rng.normal(size=(6000, 16))
    query, vec, _ = VantagePointTree(np.arange(6000), vectors).search(np.arange(200), vectors[:200], 10, factor)
    found = set(zip(query.tolist(), vec.tolist()))
    scores = vectors[:200] @ vectors.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    wanted = {(q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:10]}
    assert len(wanted & found) >= (1 if factor == 1 else 0.9) * len(wanted)


def test_no_vectors(spark):
    vectors = usable(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest(vectors, vectors).collect() == []
