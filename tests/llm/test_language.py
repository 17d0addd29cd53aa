"""Languages of held-out documents."""

import os

import pytest
from pyspark.sql import functions as F

from ludex.llm.language import LanguageModel, identify_language, learn_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text is not null and lang is not null")
    known, held_out = docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")
    found = identify_language(held_out, learn_languages(known))
    right, accepted = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.97 and accepted > 0.99


@pytest.mark.parametrize("length, least", [(12, 0.9), (25, 0.95), (39, 0.97), (41, 0.97), (80, 0.97)])
def test_short_texts_are_told_in_the_same_way(spark, sf001, length, least):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text is not null and lang is not null")
    pieces = docs.where("doc_id % 3 = 0 and length(text) >= 200").withColumn("text", F.expr(f"substring(text, 101, {length})"))
    found = identify_language(pieces.where(r"text rlike '\\p{L}{4}'"), learn_languages(docs.where("doc_id % 3 != 0")))
    right, accepted = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > least and accepted > 0.95


def test_only_the_most_frequent_labels_are_learned(spark):
    # made-up labels, as dirty data may hold them
    stray = [(f"stray {i}", f"word{chr(97 + i % 26)} number") for i in range(300)]
    rows = spark.createDataFrame([("en", "the end of the day")] * 3 + [("de", "das ende des tages")] * 2 + stray, "lang string, text string")
    assert learn_languages(rows, languages=3).dictionaries.keys() == {"en", "de", "stray 0"}


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_texts_in_a_language_that_was_not_learned_go(spark, sf001, left_out):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text is not null and lang is not null")
    model = learn_languages(docs.where(F.col("lang") != left_out).where("doc_id % 3 != 0"))
    pieces = docs.where("doc_id % 3 = 0 and length(text) >= 200").withColumn("size", F.explode(F.array(F.lit(200), F.lit(100_000))))
    found = identify_language(pieces.withColumn("text", F.expr("substring(text, 1, size)")), model)
    kept = {(r["left"], r["size"]): r["kept"] for r in found.groupBy((F.col("lang") == left_out).alias("left"), "size").agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
    assert max(kept[True, 200], kept[True, 100_000]) < 0.05 and min(kept[False, 200], kept[False, 100_000]) > 0.97


def test_texts_without_letters_and_models_without_languages(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 !? _", "c"), (6, "² ½ ⅓", "f"), (7, "Ⅷ ①", "g"), (4, "the end of the day", "d"), (5, "the " * 60_000, "e")], "doc_id int, text string, score string")
    model = LanguageModel({"en": b"the end of the day", "de": b"das ende des tages"})
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in identify_language(rows, model).collect()}
    assert [found[i] for i in (1, 2, 3, 6, 7)] == [("und", False)] * 5 and found[4] == ("en", True) and 5 in found
    none = learn_languages(spark.createDataFrame([(None, "x"), ("en", None)], "lang string, text string"))
    assert {r.lang_pred for r in identify_language(rows, none).collect()} == {"und"}
