"""Exact near-duplicate groups of documents by a join in the metric space of the Jaccard distance.

The Jaccard distance of two sets, one less the share of their union that they have in common, obeys the
triangle inequality. The join uses it with two kinds of pivots:

1. Single shingles are the first pivots. A set lies nearest to the shingles it contains and farthest from
   all others; among its own, the rarest come first. Two sets within the radius differ in few shingles, so
   each is replicated to as many of its rarest shingles as a partner could lack, plus one: then some
   region holds both. (Whole documents can't be the first pivots: nearly every document is at distance 1
   from nearly every other, so all of them would lie on every boundary.)
2. One document of each region is the pivot of a cell, which gets all documents of its regions. Inside a
   cell, documents divide into Voronoi regions of some pivots, boundary documents are copied by the
   triangle inequality, and regions are joined recursively.

Documents first come to their cells as short bit strings, whose Hamming distance never exceeds the number of
shingles that two sets don't share. Only documents with a possible partner follow with their whole sets.

Rarity comes from a table of fixed size that counts the shingles of all documents by hash. Any such order is
exact; a good one keeps phrases that many documents share from making large regions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import connected_components
from ludex.llm.frames import cut, map_texts, small_or_shuffled
from ludex.llm.shingles import mix, shingle_sets

#: Counters of the rarity table: 2 ** 22, sent in blocks of 2 ** 16.
RARITY_BITS, BLOCK_BITS = 22, 16
#: Shingles of one cell that a task joins in memory; larger cells are split first.
CELL_SHINGLES = 2_000_000
#: What a document weighs besides its shingles.
DOCUMENT_WEIGHT = 100
#: Regions of at most so many documents are joined pair by pair.
LEAF_DOCUMENTS = 48
PIVOTS = 8


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of documents.

    Two documents are linked when their sets of `width`-word shingles have at least `percent` percent of
    their union in common; component_id is the smallest id that links lead to, the own one included. A text
    of fewer words is one shingle. Null texts and texts without words have no shingles and no links. Rows
    that repeat an id each get a row; a row without an id is kept, but never names a group. Sets are compared
    as 64-bit hashes.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scanned = cut(map_texts(texts, _profiles(width), _PROFILE))
    profiles = scanned.where("block is null").select("doc_id", "n_shingles", "key")
    bits = scanned.where("bits is not null").select("key", "bits").dropDuplicates(["key"])
    rarity = texts.sparkSession.sparkContext.broadcast(_rarity(scanned.where("block is not null")))

    anchors = map_texts(texts.select("text"), _anchors(width, percent, rarity), "anchor long, key long, n int")
    members = cut(
        anchors.repartition("anchor").sortWithinPartitions("anchor", "key")
        .mapInArrow(_cells, "cell long, key long, n int").distinct()
    )

    def sets_of(keys: DataFrame) -> DataFrame:
        wanted = small_or_shuffled(cut(keys.select("key").distinct()))
        sets = map_texts(texts.select("text"), _sets(width), "key long, shingles binary")
        return sets.join(wanted, "key", "left_semi").dropDuplicates(["key"])

    members, links = _split_large_cells(members, sets_of, percent, cell_shingles)
    members = cut(
        members.join(bits, "key").select("cell", "key", "n", "bits")
        .groupBy("cell").applyInArrow(_possible(percent), "cell long, key long")
    )
    found = (
        members.join(sets_of(members), "key").select("cell", "key", "shingles")
        .groupBy("cell").applyInArrow(_join_cell(percent), "a long, b long")
    )
    groups = connected_components(found.union(links) if links else found)

    grouped = profiles.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "key").alias("group")
    )
    first = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def _key(shingles: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].view(np.int64))


_PROFILE = "doc_id long, n_shingles long, key long, bits binary, block int, counts binary"


def _bits(shingles: np.ndarray) -> bytes:
    """For each residue of the hashes, whether an odd number of shingles has it: a bit or two for a shingle."""
    length = max(64, 1 << int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(length - 1)).astype(np.int64), minlength=length) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(width: int) -> Callable:
    """A row for each document, and at the end of a task its blocks of the rarity table."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key", pa.int64()), ("bits", pa.binary()), ("block", pa.int32()), ("counts", pa.binary())])

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, dtype=np.uint32)
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, bits = [], [], []
            for s in shingle_sets(batch["text"], width):
                np.add.at(counts, (s >> np.uint64(64 - RARITY_BITS)).astype(np.int64), 1)
                key = _key(s) if len(s) else None
                sizes.append(len(s))
                keys.append(key)
                bits.append(None if key is None or key in seen else _bits(s))
                seen.add(key)
            none = [None] * len(sizes)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "key": keys, "bits": bits, "block": none, "counts": none}, schema
            )
        blocks = {i: zstandard.compress(b.tobytes(), 1) for i, b in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)) if b.any()}
        none = [None] * len(blocks)
        yield pa.RecordBatch.from_pydict(
            {"doc_id": none, "n_shingles": none, "key": none, "bits": none, "block": list(blocks), "counts": list(blocks.values())}, schema
        )

    return profiles


def _rarity(blocks: DataFrame) -> np.ndarray:
    """Add up the counters of all tasks; a byte for each, eight steps to a doubling."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                counts = np.frombuffer(zstandard.decompress(packed), dtype=np.uint32)
                total[i] = total.get(i, 0) + counts.astype(np.int64)
        steps = [np.minimum(255, 8 * np.log2(1.0 + t)).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(steps, pa.binary())], ["block", "steps"])

    table = np.zeros((1 << (RARITY_BITS - BLOCK_BITS), 1 << BLOCK_BITS), dtype=np.uint8)
    for row in blocks.select("block", "counts").repartition("block").mapInArrow(add, "block int, steps binary").collect():
        table[row["block"]] = np.frombuffer(row["steps"], dtype=np.uint8)
    return table.reshape(-1)


def _anchors(width: int, percent: int, rarity) -> Callable:
    """For each distinct set of a task, the rarest shingles that a linked set can't lack altogether."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            kept, keys, sizes = [], [], []
            for s in shingle_sets(batch["text"], width):
                if not len(s) or (key := _key(s)) in seen:
                    continue
                seen.add(key)
                ranked = rarity.value[(s >> np.uint64(64 - RARITY_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | s & np.uint64((1 << 56) - 1)
                n = len(s) - (percent * len(s) + 99) // 100 + 1
                kept.append(np.partition(ranked, n - 1)[:n] if n < len(s) else ranked)
                keys.append(key)
                sizes.append(len(s))
            counts = [len(x) for x in kept]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)),
                    pa.array(np.repeat(np.array(keys, np.int64), counts)),
                    pa.array(np.repeat(np.array(sizes, np.int32), counts)),
                ],
                ["anchor", "key", "n"],
            )

    return anchors


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor and key in; each region of two or more sets out, with its first set as the pivot."""
    anchor = pivot = size = None
    for batch in batches:
        a, k, n = (batch[c].to_numpy() for c in ("anchor", "key", "n"))
        if not len(a):
            continue
        new = np.ones(len(a), dtype=bool)
        new[1:] = a[1:] != a[:-1]
        new[0] = a[0] != anchor
        start = np.maximum.accumulate(np.where(new, np.arange(len(a)), -1))
        p = np.where(start >= 0, k[start], pivot if pivot is not None else 0)
        m = np.where(start >= 0, n[start], size if size is not None else 0)
        other = p != k
        pairs = np.unique(np.stack([p[other], k[other], n[other]]), axis=1)
        heads = np.unique(np.stack([p[other], p[other], m[other]]), axis=1)
        cell, key, of = np.concatenate([pairs, heads], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(key), pa.array(of.astype(np.int32))], ["cell", "key", "n"])
        anchor, pivot, size = a[-1], p[-1], m[-1]


def _sets(width: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {_key(s): s.tobytes() for s in shingle_sets(batch["text"], width) if len(s)}
            found = {k: s for k, s in found.items() if k not in seen}
            seen.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["key", "shingles"]
            )

    return sets


def _possible(percent: int) -> Callable:
    """Of the documents in a cell, those whose bit strings allow a partner within the radius."""

    def possible(cell: pa.Table) -> pa.Table:
        n = cell["n"].to_numpy().astype(np.int64)
        order = np.argsort(n, kind="stable")
        n = n[order]
        raw = cell["bits"].to_pylist()
        words = [np.frombuffer(raw[i], dtype=np.uint64) for i in order]
        lengths = np.array([len(w) for w in words])
        keep = np.zeros(len(n), dtype=bool)
        for length in np.unique(lengths):
            # Sets within the radius have strings as long or half as long; a long one folds to half its length.
            at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            table = np.stack([w if len(w) == length else w[:length] ^ w[length:] for w in (words[i] for i in at)])
            for k, i in enumerate(at[lengths[at] == length]):
                to = np.searchsorted(n[at], 100 * n[i] // percent, side="right")
                apart = np.bitwise_count(table[k + 1 : to] ^ table[k]).sum(axis=1, dtype=np.int64)
                # With a share of percent in common, at most (100 - p) / (100 + p) of all their shingles differ.
                near = at[k + 1 : to][apart * (100 + percent) <= (100 - percent) * (n[i] + n[at[k + 1 : to]])]
                keep[near] = True
                keep[i] |= len(near) > 0
        return cell.select(["cell", "key"]).take(pa.array(order[keep]))

    return possible


class _Region:
    """The sets of one cell, with distances between them and the groups that links have made."""

    def __init__(self, keys: np.ndarray, sets: list[np.ndarray], percent: int):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.keys, self.sets, self.percent = keys[order], [sets[i] for i in order], percent
        self.sizes = np.array([len(s) for s in self.sets])
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def common(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many shingles set i shares with each of the others."""
        own, rest = self.sets[i], np.concatenate([self.sets[j] for j in others])
        at = np.minimum(np.searchsorted(own, rest), len(own) - 1)
        return np.add.reduceat((own[at] == rest).astype(np.int64), np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]]))

    def compare(self, i: int, others: np.ndarray) -> np.ndarray:
        """Link set i with those of the others within the radius; return all distances."""
        both = self.common(i, others)
        union = self.sizes[i] + self.sizes[others] - both
        for j in others[(100 * both >= self.percent * union) & (others != i)]:
            if self.group[i] != self.group[j]:
                self.links.append((self.keys[i], self.keys[j]))
                self.group[self.group == self.group[j]] = self.group[i]
        return 1 - both / union

    def join(self, members: np.ndarray) -> None:
        """Find links until all members that links connect are in one group. Members ascend, and so do sizes."""
        if len(members) > LEAF_DOCUMENTS:
            near = np.full(len(members), np.inf)
            distances, pivot = [], members[0]
            while len(distances) < PIVOTS:
                distances.append(self.compare(pivot, members))
                near = np.minimum(near, distances[-1])
                pivot = members[np.argmax(near)]
            if (self.group[members] == self.group[members[0]]).all():
                return
            window = 2 * (1 - self.percent / 100) + 1e-9
            regions = [members[d <= near + window] for d in distances]
            if max(map(len, regions)) <= 0.7 * len(members):
                for region in regions:
                    self.join(region)
                return
        for at, i in enumerate(members):
            rest = members[at + 1 :]
            rest = rest[(self.percent * self.sizes[rest] <= 100 * self.sizes[i]) & (self.group[rest] != self.group[i])]
            if len(rest):
                self.compare(i, rest)


def _join_cell(percent: int) -> Callable:
    def join_cell(cell: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, dtype=np.uint64) for x in cell["shingles"].to_pylist()]
        region = _Region(cell["key"].to_numpy(), sets, percent)
        region.join(np.arange(len(sets)))
        return pa.table({k: pa.array([x[i] for x in region.links], pa.int64()) for i, k in enumerate("ab")})

    return join_cell


def _split_large_cells(
    members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split cells of more than `limit` shingles into parts that a task can join; also return links found on the way.

    Each round links all documents of a large cell that lie within the radius of a pivot: they are one group,
    whatever the distances between them. Pivots are taken from outside the group while that shrinks the rest.
    Then every part of the group meets the rest, and every part of the rest every other.
    """
    weight = F.col("n") + DOCUMENT_WEIGHT
    weights = members.groupBy("cell").agg(F.sum(weight).alias("weight")).where(F.col("weight") > limit)
    large = cut(weights.select("cell"))
    if large.isEmpty():
        return members, None
    small = members.join(large, "cell", "left_anti")
    sets = cut(sets_of(members.join(large, "cell")))
    state = members.join(large, "cell").withColumn("grouped", F.lit(False)).withColumn("used", F.lit(False))
    links, rest = None, None
    while True:
        state = cut(state)
        left = state.where("not grouped and not used").agg(F.count("*")).first()[0]
        if not left or (rest is not None and left > 0.8 * rest):
            break
        rest = left
        pivots = state.where("not grouped and not used").groupBy("cell").agg(F.min("key").alias("pivot"))
        pivots = pivots.join(sets.select(F.col("key").alias("pivot"), F.col("shingles").alias("center")), "pivot")
        near = cut(
            state.join(sets, "key").join(pivots, "cell")
            .mapInArrow(_near_pivot(percent), "cell long, key long, n int, grouped boolean, used boolean, pivot long, near boolean")
        )
        found = near.where("near and key != pivot").select(F.col("key").alias("a"), F.col("pivot").alias("b"))
        links = found if links is None else links.union(found)
        # A ball joins the group if it touches it; the first ball of a cell starts the group.
        touch = near.groupBy("cell").agg(
            (F.max(F.col("near") & F.col("grouped")) | ~F.max("grouped")).alias("joins")
        )
        state = near.join(touch, "cell").select(
            "cell", "key", "n", (F.col("grouped") | (F.col("near") & F.col("joins"))).alias("grouped"),
            (F.col("used") | (F.col("key") == F.col("pivot"))).alias("used"),
        ).union(state.join(pivots, "cell", "left_anti").select("cell", "key", "n", "grouped", "used"))
    # What has been a pivot is compared with all; what is in the group needs no comparison within it.
    state = state.where("grouped or not used")
    parts = state.groupBy("cell").agg(
        F.ceil(F.sum(F.when(F.col("grouped"), weight).otherwise(0)) * 2 / limit).alias("groups"),
        F.ceil(F.sum(F.when(F.col("grouped"), 0).otherwise(weight)) * 4 / limit).alias("rests"),
    ).where("rests > 0")
    part = F.pmod(F.xxhash64("key"), F.when(F.col("grouped"), F.greatest("groups", F.lit(1))).otherwise(F.col("rests")))
    placed = state.join(parts, "cell").withColumn("part", part)
    pairs = F.when(
        F.col("grouped"), F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: F.xxhash64("cell", F.lit("group"), "part", r))
    ).otherwise(F.concat(
        F.when(F.col("groups") > 0, F.transform(F.sequence(F.lit(0), F.greatest("groups", F.lit(1)) - 1), lambda g: F.xxhash64("cell", F.lit("group"), g, "part")))
        .otherwise(F.array().cast("array<bigint>")),
        F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: F.xxhash64("cell", F.lit("rest"), F.least("part", r), F.greatest("part", r))),
    ))
    return small.union(placed.select(F.explode(pairs).alias("cell"), "key", "n")), links


def _near_pivot(percent: int) -> Callable:
    def near_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for s, c in zip(batch["shingles"].to_pylist(), batch["center"].to_pylist(), strict=True):
                s, c = np.frombuffer(s, dtype=np.uint64), np.frombuffer(c, dtype=np.uint64)
                both = len(np.intersect1d(s, c, assume_unique=True))
                near.append(100 * both >= percent * (len(s) + len(c) - both))
            names = ["cell", "key", "n", "grouped", "used", "pivot"]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), pa.array(near, pa.bool_())], [*names, "near"])

    return near_pivot
