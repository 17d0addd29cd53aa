"""Identify languages by compression: the dictionary that shortens a text most names its language."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts

#: Labelled documents of a language that make its dictionary, and the characters taken from each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 200, 1_000
#: Texts are compressed in slices, so that every part is measured against the dictionary and not its own past. What a
#: dictionary saves is judged by slices as long as the sample texts, since it saves less of a longer one.
SLICE, JUDGED_SLICE = 4_000, 1_000
LEVEL = 6
#: Labels that are learned: those that most documents bear.
LANGUAGES = 100
#: Blanks after every slice. They compress to almost nothing, but without them short texts would be stored as they are.
BLANKS = b" " * 64
#: A text is in its best language if the dictionary saves this share of what it saves for nine in ten sample texts
#: of about the same length.
LEAST_SHARE = 0.6
#: Bytes of the lengths at which savings are measured.
LENGTHS = (8, 16, 32, 64, 128, 256, 512, 1_024)
#: Sample texts are measured against the others of their language, in so many parts.
PARTS = 5
#: What a dictionary has to save where the sample is too small to tell.
USUAL_SAVING = 0.15
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """For each language the text that serves as its zstandard dictionary, and the share of a text of each of the
    `LENGTHS` that it usually saves."""

    dictionaries: dict[str, bytes]
    savings: dict[str, list[float]] = field(default_factory=dict)


def _letters(text: str) -> str:
    """Lower-case words with single spaces; digits, marks and markup tell nothing about a language."""
    letters = _OTHER.sub(" ", text.lower()).strip()
    # signs such as ½ and Ⅷ are neither digits nor letters
    return letters if any(map(str.isalpha, letters)) else ""


def _encoder(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    words = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


#: Bytes that any compressed slice takes besides its text.
_FRAME = len(_encoder().compress(BLANKS))


def _size(encoder: zstandard.ZstdCompressor, data: bytes, length: int = SLICE) -> int:
    return sum(max(1, len(encoder.compress(data[i : i + length] + BLANKS)) - _FRAME) for i in range(0, len(data), length))


def _saving(encoder: zstandard.ZstdCompressor, plain: zstandard.ZstdCompressor, data: bytes) -> float:
    return 1 - _size(encoder, data, JUDGED_SLICE) / _size(plain, data, JUDGED_SLICE)


def _usual_savings(texts: list[str]) -> list[float]:
    """What nine in ten texts of a language, cut to each of the lengths, save at least by a dictionary of the others."""
    plain, saved = _encoder(), {length: [] for length in LENGTHS}
    for part in range(PARTS):
        others = _encoder(" ".join(t for i, t in enumerate(texts) if i % PARTS != part).encode())
        for text in texts[part::PARTS]:
            data = text.encode()
            for length in LENGTHS:
                if len(data) >= min(length, JUDGED_SLICE) * 3 // 4:
                    saved[length].append(_saving(others, plain, data[:length]))
    return [sorted(s)[len(s) // 10] if len(s) >= 2 * PARTS else USUAL_SAVING for s in saved.values()]


def _nearest_length(data: bytes) -> int:
    """The place among `LENGTHS` of the length nearest to that of the data, by their ratio."""
    return min(range(len(LENGTHS)), key=lambda i: max(LENGTHS[i] / len(data), len(data) / LENGTHS[i]))


def learn_languages(
    labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS,
    languages: int = LANGUAGES, text_column: str = "text", label_column: str = "lang",
) -> LanguageModel:
    """Make a dictionary for each language from the starts of at most `documents` labelled texts.

    The sample is the same in every run: the texts with the smallest hashes. Only the `languages` most frequent
    labels are learned, the first by name in a tie, so that stray labels can't fill the memory. Rows without a label
    or text are ignored. Without any labelled text, every later text is unknown.
    """
    labels = labelled.groupBy(F.col(label_column).alias("label")).count().where("label is not null")
    learned = [r["label"] for r in labels.orderBy(F.desc("count"), "label").limit(languages).collect()]
    labelled = labelled.where(F.col(label_column).isin(learned))
    rows = labelled.select(F.col(label_column).alias("label"), F.substring(text_column, 1, characters).alias("text"))
    hashed = rows.where(r"label is not null and text rlike '\\p{L}'").withColumn("hash", F.xxhash64("text"))
    # Only hashes are shuffled; the texts of the few chosen ones are read again.
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    chosen = hashed.select("label", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= documents)
    found = hashed.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "rank").agg(F.min("text").alias("text"))
    sample = found.orderBy("label", "rank").collect()
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["label"], []).append(_letters(row["text"]))
    return LanguageModel({label: " ".join(t).encode() for label, t in texts.items()}, {label: _usual_savings(t) for label, t in texts.items()})


def identify_language(documents: DataFrame, model: LanguageModel, least_share: float = LEAST_SHARE, text_column: str = "text") -> DataFrame:
    """Add lang_pred, score and accepted to each row, replacing columns of these names.

    lang_pred is the language whose dictionary encodes the whole text in the fewest bytes, the first by name in a
    tie, or `und` for texts without letters. score is the share by which the second-best encoding is longer, from 0
    to 1. accepted is false for `und`, and for texts in a language that was not learned: the best dictionary saves
    less than `least_share` of what it saves for texts of its own language and about this length.
    """
    added = {"lang_pred": "string", "score": "double", "accepted": "boolean"}
    rows = documents.drop(*added)
    schema = rows.withColumns({n: F.lit(None).cast(t) for n, t in added.items()}).schema
    usual = [USUAL_SAVING] * len(LENGTHS)
    learned = [
        (name, text, [least_share * s for s in model.savings.get(name, usual)]) for name, text in sorted(model.dictionaries.items())
    ]
    return map_texts(rows, _identifier(documents.sparkSession.sparkContext.broadcast(learned), text_column), schema)


def _identifier(shared, text_column: str) -> Callable:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _judge(shared.value)
        for batch in batches:
            found = [best(t) for t in batch[text_column].to_pylist()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "accepted"])

    return identify


def _judge(learned: list[tuple[str, bytes, list[float]]]) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function from a text to its language, score and whether it is in that language."""
    encoders, plain = [_encoder(text) for _, text, _ in learned], _encoder()

    def best(text: str | None) -> tuple[str, float, bool]:
        letters = _letters(text or "")
        if not letters or not learned:
            return UNKNOWN, 0.0, False
        data = letters.encode()
        sizes = [_size(e, data) for e in encoders]
        first = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != first), default=2 * sizes[first])
        accepted = _saving(encoders[first], plain, data) >= learned[first][2][_nearest_length(data)]
        return learned[first][0], 1 - sizes[first] / second, accepted

    return best
