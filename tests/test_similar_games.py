"""Similar games against a comparison of all pairs."""

import os

import numpy as np
import pytest

from ludex.operators.similar import similar_games
from ludex.plans.catalogue import catalogue


def all_similarities(tags):
    rows = [r for r in tags.collect() if r["tag"] is not None and (r["votes"] or 0) > 0]
    ids = {g: i for i, g in enumerate(sorted({r["steam_appid"] for r in rows}))}
    names = {t: i for i, t in enumerate(sorted({r["tag"] for r in rows}))}
    votes = np.zeros((len(ids), len(names)))
    for r in rows:
        votes[ids[r["steam_appid"]], names[r["tag"]]] = r["votes"]
    unit = votes / np.sqrt((votes**2).sum(axis=1, keepdims=True))
    likeness = unit @ unit.T
    np.fill_diagonal(likeness, 0)
    return ids, likeness


@pytest.mark.parametrize("folder, block", [("sf0.01", 1000), ("sf0.1", 1000), ("sf0.1", 500)])
def test_partners_are_nearly_the_best(spark, data_root, folder, block):
    tags = catalogue(spark, os.path.join(data_root, folder)).tags
    ids, likeness = all_similarities(tags)
    found = np.zeros((len(ids), 10))
    pairs = set()
    for r in similar_games(tags, block=block).collect():
        assert r["steam_appid"] != r["similar_appid"]
        assert r["similarity"] == pytest.approx(likeness[ids[r["steam_appid"]], ids[r["similar_appid"]]])
        pairs.add((r["steam_appid"], r["similar_appid"]))
        found[ids[r["steam_appid"]], r["rank"] - 1] = r["similarity"]
    assert len(pairs) == (found > 0).sum()
    best = -np.sort(-likeness, axis=1)[:, :10]
    good = (found >= 0.95 * best - 1e-12).all(axis=1).mean()
    assert good >= (1 if block >= len(ids) else 0.95), good


def test_games_without_common_tags_have_no_partner(spark):
    # made up for the test: equal, partly equal and unrelated tags, and votes that don't count
    rows = [(1, "A", 3), (2, "A", 5), (3, "A", 3), (3, "B", 4), (4, "C", 9), (5, None, None), (6, "A", 0)]
    tags = spark.createDataFrame(rows, "steam_appid bigint, tag string, votes bigint")
    got = [(r[0], r[1], r[2], round(r[3], 9)) for r in similar_games(tags).orderBy("steam_appid", "rank").collect()]
    assert got == [(1, 1, 2, 1.0), (1, 2, 3, 0.6), (2, 1, 1, 1.0), (2, 2, 3, 0.6), (3, 1, 1, 0.6), (3, 2, 2, 0.6)]
    assert similar_games(tags.limit(0)).count() == 0
