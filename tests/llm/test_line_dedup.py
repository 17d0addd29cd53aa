"""Repeated lines against plain Python, and the store of lines over several batches."""

import hashlib
import random
from collections import defaultdict

from ludex.llm.line_dedup import LineRuns, drop_repeated_lines, lines_of
from ludex.llm.queries import documents_without_repeated_lines

LINES = [
    "All rights reserved by the owner", "  all RIGHTS reserved by the owner\t", "twenty characters ab", "nineteen characters", "", "É twenty characters é", "é twenty characters é",
    "only here and nowhere else", "x" * 50_000,
]


def brute_force(docs):
    """doc_id, lines, lines dropped and the text left, for rows with different ids."""
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(upper)
    holders = defaultdict(set)
    split = {i: (text or "").split("\n") for i, text in docs}
    for i, lines in split.items():
        for line in lines:
            holders[key(line)].add(i)
    goes = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    for i, lines in split.items():
        kept = [line for line in lines if not goes(i, line)]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def random_documents(count, seed=1):
    draw = random.Random(seed)
    texts = ["\n".join(draw.choices(LINES, k=draw.randrange(1, 9))) for _ in range(count - 2)]
    return list(enumerate([None, *texts, ""]))


def test_documents_equal_brute_force(spark):
    docs = random_documents(60)
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id bigint, text string, copy string, n_lines int").repartition(5)
    got = drop_repeated_lines(rows, batches=6)
    assert got.columns == ["doc_id", "text", "copy", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()) == sorted(brute_force(docs))


def test_digests_of_a_table(spark, tmp_path):
    docs = random_documents(20, seed=2)
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, documents_without_repeated_lines(spark, str(tmp_path)).collect()))
    assert got == sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in brute_force(docs))


def test_rows_of_one_id_or_none(spark):
    line = "a line that every row holds"
    rows = [(7, line), (7, line), (7, line + "\nmore"), (None, line), (3, line)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    want = [(None, "", 1), (3, "", 1), (7, line, 0), (7, line, 0), (7, line + "\nmore", 0)]
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in got.collect()), key=str) == sorted(want, key=str)
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_runs_are_merged_by_level(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), fan_in=3)
    batch = lambda i: lines_of(spark.createDataFrame([(i, f"this line comes with all of them\nand line {i:04} comes alone")], "doc_id bigint, text string"))
    assert [r.line for r in runs.unrepeated(batch(0)).collect()] == [0, 1]
    seen = []
    for i in range(10):
        runs.add(batch(i))
        seen.append([r[:2] for r in runs.covered()])
    assert seen[1] == [(0, 0), (1, 1)] and seen[2] == [(0, 2)] and seen[7] == [(0, 2), (3, 5), (6, 6), (7, 7)] and seen[9] == [(0, 8), (9, 9)]
    assert [r.line for r in LineRuns(spark, runs.folder, fan_in=3).unrepeated(batch(5)).collect()] == [1]
    assert [r.line for r in runs.unrepeated(batch(9)).orderBy("line").collect()] == [0, 1]
