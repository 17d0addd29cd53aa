"""Ranked search over words, with an index whose postings lie in strata of documents of equal length.

A document's score only depends on its length through a normaliser m, a rounded ratio to the mean length. So all
documents of one m, its stratum, in which a term occurs equally often get the same impact from it, worked out once. The
largest count of a term in a stratum bounds its impact there, and the sum of such bounds what any document of the
stratum can reach. Strata are visited by falling bound, until none left can reach the k best found.

The index is cut into shards by a hash of the document, each of which holds about `SHARD_POSTINGS` pairs of a document
and a term, whatever documents or terms are common. A term is known by 64 bits of a hash.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.frames import cut, map_texts, small_or_shuffled

SHARD_POSTINGS = 2_000_000
#: Terms of searches that are looked up together in a shard.
BLOCK_TERMS = 100_000

# ASCII letters, lower-cased, digits and all bytes of other characters make up terms; the rest parts them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_TERMS = "array<bigint>"


def count_terms(texts: DataFrame, id_column: str, text_column: str = "text") -> DataFrame:
    """The terms of each text: (id_column, n, terms, counts), with n counting repeats; a null text has none."""
    kind = texts.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[bytes, int] = {}
        for batch in batches:
            said = [t.translate(_TERM_BYTES).split() for t in batch["text"].cast(pa.binary()).to_pylist()]
            found = [Counter(words) for words in said]
            new = set().union(*found).difference(hashes)
            hashes.update((w, xxhash.xxh3_64_intdigest(w) - (1 << 63)) for w in new)
            size = np.array([len(f) for f in found])
            until = pa.array(np.append(0, np.cumsum(size)), pa.int32())
            terms = np.fromiter((hashes[w] for f in found for w in f), np.int64, size.sum())
            times = np.fromiter((n for f in found for n in f.values()), np.int64, size.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(w) for w in said], pa.int64()), pa.ListArray.from_arrays(until, terms), pa.ListArray.from_arrays(until, times)],
                ["id", "n", "terms", "counts"],
            )
            if len(hashes) > 1_000_000:
                hashes.clear()

    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return map_texts(rows, count, f"id {kind}, n bigint, terms {_TERMS}, counts {_TERMS}").withColumnRenamed("id", id_column)


def build_index(documents: DataFrame, folder: str, text_column: str = "text", shard_postings: int = SHARD_POSTINGS) -> None:
    """Write an index of all terms of all documents below `folder`.

    Documents without terms and rows without a doc_id take no part. Rows that share a doc_id are parts of a document,
    each with a length of its own, whose scores add up.
    """
    spark = documents.sparkSession
    counted = os.path.join(folder, "terms")
    count_terms(documents.where("doc_id is not null"), "doc_id", text_column).where("n > 0").write.parquet(counted)
    counts = spark.read.parquet(counted)
    totals = counts.agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words"),
        F.greatest(F.ceil(F.sum(F.size("terms")) / shard_postings), F.lit(1)).cast("int").alias("shards"),
    )
    totals.write.parquet(os.path.join(folder, "totals"))
    total = spark.read.parquet(os.path.join(folder, "totals")).first()
    m = F.expr(f"100 - 25 + (25 * n * {total.documents}L) div {max(total.words, 1)}L")
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(total.shards)).cast("int")
    placed = counts.select(shard.alias("shard"), "doc_id", m.alias("m"), "terms", "counts")
    schema = f"shard int, term bigint, holders bigint, m {_TERMS}, tf {_TERMS}, size {_TERMS}, docs {_TERMS}"
    placed.groupBy("shard").applyInArrow(_stratify, schema).write.parquet(os.path.join(folder, "postings"))


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column."""
    fresh = np.ones(len(sorted_columns[0]), dtype=bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return np.flatnonzero(fresh)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def _stratify(shard: pa.Table) -> pa.Table:
    """One row for each term of a shard: its documents by m, then tf, and the m, tf and size of each such group."""
    (term, size), (tf, _) = _flat(shard["terms"]), _flat(shard["counts"])
    m, doc = np.repeat(shard["m"].to_numpy(), size), np.repeat(shard["doc_id"].to_numpy(), size)
    order = np.lexsort((tf, m, term))
    term, m, tf, doc = term[order], m[order], tf[order], doc[order]
    groups, terms = _starts(term, m, tf), _starts(term)
    by_group = pa.array(np.append(np.searchsorted(groups, terms), len(groups)), pa.int32())
    in_group = lambda values: pa.ListArray.from_arrays(by_group, values)
    return pa.table({
        "shard": pa.repeat(shard["shard"][0], len(terms)),
        "term": term[terms],
        "holders": np.diff(np.append(terms, len(term))),
        "m": in_group(m[groups]), "tf": in_group(tf[groups]), "size": in_group(np.diff(np.append(groups, len(term)))),
        "docs": pa.ListArray.from_arrays(pa.array(np.append(terms, len(term)), pa.int32()), doc),
    })


def search_index(spark: SparkSession, folder: str, searches: DataFrame, k: int = 20, text_column: str = "text") -> DataFrame:
    """The `k` documents with the highest score above 0 for each search: item_id, rank (from 1), doc_id and score.

    Ties go to the smaller doc_id. `searches` holds item_id and a text; rows that are equal in both count once, and
    different texts of one id are searched as one.
    """
    postings, total = spark.read.parquet(os.path.join(folder, "postings")), spark.read.parquet(os.path.join(folder, "totals")).first()
    asked = count_terms(searches.select("item_id", text_column).distinct(), "item_id", text_column)
    pairs = asked.select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    pairs = pairs.groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times"))
    pairs = cut(pairs)
    blocks = pairs.count() // BLOCK_TERMS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")

    found = postings.select("term", "holders").join(small_or_shuffled(cut(pairs.select("term").distinct())), "term", "left_semi")
    holders = found.groupBy("term").agg(F.sum("holders").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.documents + 2) / (2.0 * F.col("df") + 1)))
    wanted = pairs.select("term", block).distinct().join(holders, "term").select("term", "block", weight.alias("weight"))
    entries = postings.join(small_or_shuffled(cut(wanted.where("weight > 0"))), "term")

    lists = pairs.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("times").alias("times"))
    everywhere = lists.select("item_id", "terms", "times", block, F.explode(F.sequence(F.lit(0), F.lit(total.shards - 1))).alias("shard"))
    kind = searches.schema["item_id"].dataType.simpleString()
    best = entries.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block")).applyInArrow(
        _search_shard(k), f"item_id {kind}, doc_id bigint, score bigint"
    )
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_shard(k: int):
    def search(entries: pa.Table, searches: pa.Table) -> pa.Table:
        ids, docs, scores = [], [], []
        if len(entries) and len(searches):
            shard = _Shard(entries)
            for item, terms, times in zip(searches["item_id"], searches["terms"], searches["times"], strict=True):
                doc, score = shard.best(terms.values.to_numpy(), times.values.to_numpy(), k)
                ids += [item.as_py()] * len(doc)
                docs.append(doc)
                scores.append(score)
        none = np.array([], dtype=np.int64)
        return pa.table({
            "item_id": pa.array(ids, searches["item_id"].type),
            "doc_id": np.concatenate([none, *docs]), "score": np.concatenate([none, *scores]),
        })

    return search


class _Shard:
    """The postings of one shard for some terms, ready to be searched."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("term")
        self.terms = entries["term"].to_numpy()
        m, groups = _flat(entries["m"])
        tf, size, doc = _flat(entries["tf"])[0], _flat(entries["size"])[0], _flat(entries["docs"])[0]
        self.impact = np.repeat(entries["weight"].to_numpy(), groups) * ((1_000_000_000 * tf) // (1000 * tf + 12 * m))
        self.docs, self.doc = np.unique(doc, return_inverse=True)
        self.strata, self.stratum = np.unique(m, return_inverse=True)
        self.size, self.first = size, np.cumsum(size) - size
        self.until = np.cumsum(groups)
        # groups of a term lie by m, then tf, so the last one of a stratum has its largest impact
        self.tops = np.append(_starts(np.repeat(np.arange(len(groups)), groups), m)[1:], len(m)) - 1
        self.tops_until = np.searchsorted(self.tops, self.until)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, times = at[known], times[known]
        bound = np.zeros(len(self.strata), dtype=np.int64)
        for t, n in zip(at, times, strict=True):
            tops = self.tops[self.tops_until[t - 1] if t else 0 : self.tops_until[t]]
            bound[self.stratum[tops]] += n * self.impact[tops]
        order = np.argsort(-bound, kind="stable")
        score = np.zeros(len(self.docs), dtype=np.int64)
        least, begin, step = 1, 0, 4
        while begin < len(order) and bound[order[begin]] >= least:
            visit = np.zeros(len(bound), dtype=bool)
            visit[order[begin : begin + step]] = True
            visit &= bound >= least
            for t, n in zip(at, times, strict=True):
                lo, hi = self.until[t - 1] if t else 0, self.until[t]
                groups = lo + np.flatnonzero(visit[self.stratum[lo:hi]])
                size = self.size[groups]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                # a term lists a document once in each of its rows
                np.add.at(score, self.doc[np.repeat(self.first[groups], size) + within], np.repeat(n * self.impact[groups], size))
            if len(score) > k:
                least = max(least, int(np.partition(score, -k)[-k]))
            begin, step = begin + step, step * 8
        hits = np.flatnonzero(score >= least)
        hits = hits[np.argsort(-score[hits], kind="stable")][:k]
        return self.docs[hits], score[hits]
