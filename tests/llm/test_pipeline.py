"""The corpus pipeline on small documents; addresses in them are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int, _row string, key int"
WORDS = {
    "en": "the of and a house water over under never green paper river tree old light stone small bird which there".split(),
    "de": "der die das und ein haus wasser über unter niemals grün papier fluss baum alt licht stein klein vogel welche".split(),
}
QUESTION = "what small bird sings in the old tree by the river while seven green boats pass under the stone bridge at night"


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def tables(spark, folder, rows):
    # the last columns carry names that the operators use themselves
    docs = [(i, t, lang, None, None if t is None else len(t), f"s{i}", 7, "r", None) for i, t, lang in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def documents():
    rng = random.Random(8)
    rows = [(i, prose(rng, lang, 120), lang if i % 5 else None) for i, lang in enumerate(["en", "de"] * 20)]
    copied = rows[3][1]
    rows += [(100 + i, copied, "de") for i in range(5)] + [(110, copied + " ende", "de"), rows[4], rows[4]]
    rows += [(120, rows[0][1] + " " + QUESTION + " " + prose(rng, "en", 60), "en")]
    rows += [(130, prose(rng, "en", 80) + " write to jo.doe@mail7.example now", "en"), (None, prose(rng, "en", 50), "en")]
    rows += [(140, None, "en"), (141, "", None), (142, "12 34 !?", "de"), (143, prose(rng, "en", 30_000), "en")]
    return rows


def test_each_stage_takes_effect(spark, tmp_path):
    tables(spark, str(tmp_path), documents())
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        assert spark.read.parquet(out).dtypes == docs.dtypes
        docs = spark.read.parquet(out)
        kept[name] = docs.collect()
        assert all((r.score, r.lang_pred, r["_row"]) == (f"s{r.doc_id}", 7, "r") for r in kept[name])
    ids = {name: sorted(r.doc_id or -1 for r in rows) for name, rows in kept.items()}
    given = sorted(-1 if i is None else i or -1 for i, _, _ in documents())
    assert ids["language"] == [i for i in given if i not in (140, 141, 142)]
    assert all(r.lang for r in kept["language"])
    once = set(ids["near duplicates"])
    assert len(once & {3, *range(100, 106), 110}) == 1 and ids["near duplicates"].count(4) == 1
    assert once >= set(ids["language"]) - {3, *range(100, 106), 110}
    assert set(ids["decontamination"]) == once - {120}
    changed = {r.doc_id: r for r in kept["personal data"]}
    assert changed[130].text.endswith("write to [email] now") and changed[130].n_chars == len(changed[130].text)
    assert len(kept["personal data"]) == len(kept["decontamination"])

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    tokens = sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in kept["personal data"])
    assert sum(p.length for p in pieces) == tokens


@pytest.mark.parametrize("rows", [[], [(1, None, None), (None, "", None)]])
def test_nothing_to_keep(spark, tmp_path, rows):
    tables(spark, str(tmp_path), rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
