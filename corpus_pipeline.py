"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of tables), works on all that the stage before it kept, and returns a
DataFrame, which is written as Parquet before the next one reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.config import new_run_dir
from ludex.llm.decontamination import benchmark_leaks
from ludex.llm.frames import cut, small_or_shuffled
from ludex.llm.jaccard_join import near_duplicate_groups
from ludex.llm.language import identify_language, learn_languages
from ludex.llm.packing import pack_documents
from ludex.llm.personal_data import redact_personal_data


def _keyed(docs: DataFrame) -> DataFrame:
    """Tell rows apart by id and text, since ids may be missing or repeat; the rows themselves are in `doc`."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.struct("*").alias("doc"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in missing labels from the others'."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    found = identify_language(docs.select("text", others), learn_languages(docs)).where("accepted")
    changed = {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred")}
    return found.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that are the same."""
    groups = cut(near_duplicate_groups(_keyed(docs), id_column="row"))
    copies = small_or_shuffled(cut(groups.where("doc_id != component_id").select(F.col("doc_id").alias("row")).distinct()))
    repeated = small_or_shuffled(cut(groups.groupBy(F.col("doc_id").alias("row")).count().where("count > 1").select("row")))
    kept = _keyed(docs).join(copies, "row", "left_anti")
    once = kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return kept.join(repeated, "row", "left_anti").union(once).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    leaks = benchmark_leaks(_keyed(docs), benchmark, id_column="row")
    leaking = small_or_shuffled(cut(leaks.select(F.col("doc_id").alias("row")).distinct()))
    return _keyed(docs).join(leaking, "row", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    out = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
