"""Pack tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts
from ludex.llm.tokens import word_encoder

#: Pieces that are divided into windows together.
PIECES = 512
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def differencing(lengths: list[int], windows: int) -> list[list[int]]:
    """Divide items among `windows` windows of near-equal sums, by the multiway differencing of Karmarkar and Karp.

    Every item starts as a partition of its own, with one window filled. The two partitions with the widest
    spread between fullest and emptiest window merge, fullest onto emptiest, until one partition is left.
    Returns the items of each window.
    """
    # Windows that are level with the emptiest one are left out; a partition lists the others, fullest first.
    heap = [(-n, i, [(n, (i,))]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = windows - len(a)
        if len(b) <= free:
            merged = a + b
        else:  # the fullest of b go to what is left empty in a, the rest onto the emptiest of a
            onto = len(b) - free
            low = [(x + y, (p, q)) for (x, p), (y, q) in zip(reversed(a[-onto:]), b[free:], strict=True)] if onto <= len(a) else None
            merged = a[: len(a) - onto] + b[:free] + low
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
        tie += 1
    return [_flat(items) for _, items in heap[0][2]] if heap else []


def _flat(items: tuple) -> list[int]:
    out, stack = [], [items]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack.extend(x)
        else:
            out.append(x)
    return out


def windows_within(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows that differencing keeps within capacity; their number rises until all fit."""
    total = sum(lengths)
    windows = max(1, -(-total // capacity))
    while True:
        found = differencing(lengths, windows)
        fullest = max((sum(lengths[i] for i in w) for w in found), default=0)
        if fullest <= capacity:
            return found
        windows = max(windows + 1, int(windows * (1 + (fullest / capacity - 1) / 4)))


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the pieces of all documents with their place in sequences of at most `capacity` tokens.

    A document is its token ids and `end_id`. Whole sequences are cut from its front; what remains, shorter than
    a sequence, is packed with the remainders of other documents. Columns: doc_id, start (ids of the document
    before the piece), length, ids (little-endian, 4 bytes each), doc_tokens, sequence_id, offset (in the
    sequence, without gaps). Null texts are empty and null or repeated ids stay as they are. Each task packs what
    it reads, so nothing is shuffled and at most a sequence for each task is poorly filled. Sequence ids hold the
    task's number and are the same when a lost task runs again.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return map_texts(texts, _packer(tokenizer, capacity, end_id), _SCHEMA)


def _packer(tokenizer: str, capacity: int, end_id: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        names = [x.split()[0] for x in _SCHEMA.split(", ")]
        types = [pa.binary() if x == "ids" else pa.int64() for x in names]
        rows: list[tuple] = []
        tails: list[tuple] = []

        def out() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            rows.clear()
            return batch

        def place() -> None:
            nonlocal sequence
            for window in windows_within([t[2] for t in tails], capacity):
                offset = 0
                for i in window:
                    rows.append((*tails[i], sequence, offset))
                    offset += tails[i][2]
                sequence += 1
            tails.clear()

        for batch in batches:
            # a batch holds few bytes of text; the more texts are encoded together, the more words they share
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                n = len(ids) // 4
                for start in range(0, n - capacity + 1, capacity):
                    rows.append((doc, start, capacity, ids[4 * start : 4 * (start + capacity)], n, sequence, 0))
                    sequence += 1
                if start := n % capacity:
                    tails.append((doc, n - start, start, ids[4 * (n - start) :], n))
                if len(tails) == PIECES:
                    place()
            yield out()
        place()
        yield out()

    return pack
