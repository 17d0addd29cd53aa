"""The training-data operators applied to whole tables of a folder, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.config import new_run_dir
from ludex.llm.chat_format import conversation_digests, format_conversations
from ludex.llm.decontamination import benchmark_leaks
from ludex.llm.frames import cut
from ludex.llm.html_text import extract_main_text
from ludex.llm.jaccard_join import near_duplicate_groups
from ludex.llm.language import identify_language, learn_languages
from ludex.llm.line_dedup import drop_repeated_lines
from ludex.llm.neighbours import nearest, usable
from ludex.llm.packing import pack_documents
from ludex.llm.periodic_runs import collapse_runs
from ludex.llm.personal_data import PERSONAL_KINDS, find_personal_data
from ludex.llm.ranked_search import build_index, search_index
from ludex.llm.secrets import findings_by_path, scan_blobs
from ludex.llm.token_files import read_token_files, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours, among all vectors, of every vector whose id is divisible by 20."""
    vectors = cut(usable(_table(spark, folder, "embeddings")))
    return nearest(vectors, vectors.where("id % 20 = 0"))


def formatted_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What each conversation holds after formatting for training, read back from the token ids."""
    tokenizer = tokenizer or _tokenizer("byte_bpe_50k.json")
    return conversation_digests(format_conversations(turns, tokenizer), tokenizer)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's ids lie in freshly written token files, with a checksum of the ids read back."""
    out = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), out, tokenizer or _tokenizer("word_bpe_49k.json"))
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer or _tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the item and the share found."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: The order of the rules whose spans the secrets report counts.
SECRET_KINDS = ("assign", "access", "hex")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document by kind, with a digest of the places of the three main kinds."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = findings_by_path(documents, scan_blobs(documents))
    rank = lambda f: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, SECRET_KINDS)), f["rule"]), F.lit(0)), F.lit(99))
    ordered = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), rank(f).alias("rank"), f["rule"].alias("rule"), f["end"].alias("end"))))
    base = F.filter("found", lambda f: f["rank"] < 99)
    return found.select("doc_id", ordered.alias("found")).select(
        "doc_id",
        *(_count("found", "rule", k).alias(f"n_{k}") for k in SECRET_KINDS),
        F.sha2(_joined(base, "rule"), 256).alias("base_sha256"),
        _joined(F.col("found"), "rule").alias("spans"),
    )


def _count(spans: str, field: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == kind)).cast("long")


def _joined(spans: Column, kind: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document by kind, with a digest of the places of the four main kinds."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["kind"].isin(*PERSONAL_KINDS))
    return found.select(
        "doc_id",
        *(_count("spans", "kind", k).alias(f"n_{k}") for k in PERSONAL_KINDS),
        F.sha2(_joined(base, "kind"), 256).alias("base_sha256"),
        _joined(F.col("spans"), "kind").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are held out for testing."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetitions(documents: DataFrame) -> DataFrame:
    """Passages of each document that repeat themselves four times or more: how many, the one with the most repeats,
    and digests of all their places and of the words left without them."""
    found = collapse_runs(documents.select("doc_id", "text"))
    # lengths over periods, compared exactly; of equal ones the first stays
    longer = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    best = F.aggregate("runs", none, lambda best, r: F.when(longer(best, r), r).otherwise(best))
    places = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(places, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many go because other documents repeat them, and a digest of the rest."""
    cleaned = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by weighted words."""
    index = new_run_dir(spark, "word-index")
    build_index(_table(spark, folder, "documents"), index)
    return search_index(spark, index, _table(spark, folder, "benchmark"))
