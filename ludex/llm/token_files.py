"""Token ids in compressed binary files, written and read in parallel.

A file holds blocks of 65,536 ids. The four bytes of the ids of a block are stored as four planes, all lowest
bytes first, each compressed with zstandard: the high planes are almost constant and vanish. A footer lists the
blocks and the documents, so that a reader can fetch any range of tokens:

    "TOKP" | planes of block 0 | planes of block 1 | ... | footer | length of footer (8 bytes) | "TOKP"

The footer is an Arrow stream, zstandard-compressed, of a table of documents (doc_id, n_tokens), whose metadata
hold the sizes of all planes. A folder has many files and a Parquet table `manifest`, which lists those that
count, in order. Each attempt of a task writes a file of its own name, so files of lost attempts never count.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts
from ludex.llm.tokens import word_encoder

MAGIC = b"TOKP"
BLOCK = 1 << 16
#: Texts that a task encodes together.
TEXTS = 1024


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, append `end_id` to each, and write the ids in ascending order of the documents' ids.

    `tokenizer` is a file of the tokenizers library, `folder` a new folder that executors share, as a URI or
    path that Arrow opens. A null text is empty; a null id comes first; documents that share an id are ordered
    by text. An empty table gives an empty manifest.
    """
    ordered = (
        documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    )
    written = map_texts(ordered, _writer(folder, tokenizer, end_id), "part int, file string, n_documents long, n_tokens long")
    written.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 4 bytes each)."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    manifest = spark.read.parquet(f"{folder}/manifest")  # a row for each file
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return files.repartition(max(1, manifest.count())).mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids binary")


def _writer(folder: str, tokenizer: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out = f"{uuid.uuid4().hex}.tok", None
        pack = zstandard.ZstdCompressor(level=1)
        encoder, end = word_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        documents, counts, planes, rest = [], [], [], bytearray()

        def put(block: bytes) -> None:
            parts = [pack.compress(p.tobytes()) for p in np.frombuffer(block, dtype=np.uint8).reshape(-1, 4).T]
            planes.append([len(p) for p in parts])
            out.write(b"".join(parts))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                    out.write(MAGIC)
                part = batch.slice(at, TEXTS)
                documents.append(part["doc_id"])
                for ids in encoder.encode(part["text"].to_pylist()):
                    rest += ids + end
                    counts.append(len(ids) // 4 + 1)
                    whole = len(rest) // (4 * BLOCK) * 4 * BLOCK
                    for i in range(0, whole, 4 * BLOCK):
                        put(rest[i : i + 4 * BLOCK])
                    del rest[:whole]
        if out is None:
            return
        if rest:
            put(rest)
        table = pa.table({"doc_id": pa.chunked_array(documents), "n_tokens": pa.array(counts, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema.with_metadata({"planes": json.dumps(planes)})) as stream:
            stream.write_table(table)
        footer = pack.compress(sink.getvalue())
        out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name],
            "n_documents": [len(counts)], "n_tokens": [sum(counts)],
        })

    return write


def _reader(folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as file:
                    yield from _documents(file, start)

    return read


def _documents(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    size = file.size()
    tail = file.read_at(12, size - 12)
    length = int.from_bytes(tail[:8], "little")
    if tail[8:] != MAGIC or file.read_at(4, 0) != MAGIC:
        raise ValueError("not a file of token planes, or cut short")
    with pa.ipc.open_stream(unpack.decompress(file.read_at(length, size - 12 - length))) as stream:
        planes = json.loads(stream.schema.metadata[b"planes"])
        table = stream.read_all()
    at, rest = len(MAGIC), bytearray()
    blocks = iter(planes)
    counts = table["n_tokens"].to_numpy()
    for i in range(0, len(table), TEXTS):
        ids = []
        for n in counts[i : i + TEXTS]:
            while len(rest) < 4 * n:
                parts = []
                for packed in next(blocks):
                    parts.append(np.frombuffer(unpack.decompress(file.read_at(packed, at)), dtype=np.uint8))
                    at += packed
                rest += np.stack(parts, axis=1).tobytes()
            ids.append(bytes(rest[: 4 * n]))
            del rest[: 4 * n]
        n = counts[i : i + TEXTS]
        starts = start + np.cumsum(n) - n
        start += int(n.sum())
        yield pa.RecordBatch.from_pydict({
            "doc_id": table["doc_id"].slice(i, TEXTS).combine_chunks(), "start": pa.array(starts, pa.int64()),
            "n_tokens": pa.array(n, pa.int64()), "ids": pa.array(ids, pa.binary()),
        })
