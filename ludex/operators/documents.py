"""Game documents: pruning, language parsing, arrival numbering and deduplication.

* ``prune_documents`` keeps the fifteen fields later steps use.  The document
  text is parsed with a declared schema: an absent or mistyped field becomes
  null without affecting its siblings, developers/publishers given as a bare
  string become null, genre ids are read as text whether quoted or bare, and
  ``content_descriptors`` stays raw JSON text.
* ``parse_languages`` splits the supported-languages markup into audio and
  interface lists (see its docstring).
* ``first_document_per_game`` keeps the earliest arrival per game id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.json import members
from ludex.functions.text import strip_ws
from ludex.operators.ordering import first_of_repeated, with_dense_index
from ludex.schemas import GAME_DOCUMENT, GAME_FIELDS

_STRONG = r"<strong>([^\n]*?)</strong>"
_TAG = r"<[^>\n]*>"


def prune_documents(
    stored: DataFrame, json_col: str = "game_json", keep: list[str] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """(appid, <fields>, <carry>) per stored document, parsed from its JSON text."""
    fields = keep or GAME_FIELDS
    extra = list(carry or [])
    doc = F.from_json(F.col(json_col), GAME_DOCUMENT)
    return stored.select("appid", doc.alias("_doc"), *extra).select(
        "appid", *[F.col(f"_doc.{f}").alias(f) for f in fields], *extra
    )


def parse_languages(markup: Column | str) -> Column:
    """Split supported-languages markup into ``struct<full_audio_languages, interface_languages>``.

    Audio: the distinct texts enclosed in ``<strong>...</strong>`` (shortest
    match, no line break inside), untrimmed.  Interface: every ``<...>`` tag
    without a line break inside removed, split on commas, each piece trimmed of
    Unicode white space, pieces equal to an audio entry dropped; repeats and
    empty pieces stay.  Both lists sorted by code point.  Null or ``''``
    markup gives two empty lists.  A footnote star inside ``<strong>`` is
    therefore an audio entry of its own (``English<strong>*</strong>`` gives
    audio ``['*']`` and interface ``['English*']``).
    """
    m = F.col(markup) if isinstance(markup, str) else markup
    audio = F.array_sort(F.array_distinct(F.regexp_extract_all(m, F.lit(_STRONG), 1)))
    pieces = F.transform(F.split(F.regexp_replace(m, _TAG, ""), ","), lambda p: strip_ws(p))
    interface = F.array_sort(F.filter(pieces, lambda p: ~F.array_contains(audio, p)))
    empty = F.array().cast("array<string>")
    blank = m.isNull() | (m == F.lit(""))
    return F.struct(
        F.when(blank, empty).otherwise(audio).alias("full_audio_languages"),
        F.when(blank, empty).otherwise(interface).alias("interface_languages"),
    )


_FOOTNOTE = r"(?s)<br\s*/?>.*$"
_STAR = r"<strong>\*</strong>"
_WRAPPED = r"<strong>[^<\n]*[^*<\n][^<\n]*</strong>"


def parse_languages_marked(markup: Column | str) -> Column:
    """Read the markup as the store means it: starred or bold names have full audio.

    Everything from the first ``<br>`` (the footnote) is dropped.  Each
    comma-separated entry, with tags and ``*`` removed and trimmed, is an
    interface language; an entry followed by ``<strong>*</strong>`` or wrapped
    in ``<strong>`` is also an audio language.  Both lists are distinct and
    sorted by code point; empty names are left out.
    """
    m = F.col(markup) if isinstance(markup, str) else markup
    body = F.regexp_replace(F.coalesce(m, F.lit("")), _FOOTNOTE, "")
    entries = F.transform(
        F.split(body, ","),
        lambda e: F.struct(
            strip_ws(F.regexp_replace(F.regexp_replace(e, _TAG, ""), r"\*", "")).alias("name"),
            (e.rlike(_STAR) | e.rlike(_WRAPPED)).alias("audio"),
        ),
    )
    named = F.filter(entries, lambda e: e["name"] != F.lit(""))
    audio = F.filter(named, lambda e: e["audio"])
    return F.struct(
        F.array_sort(F.array_distinct(F.transform(audio, lambda e: e["name"]))).alias("full_audio_languages"),
        F.array_sort(F.array_distinct(F.transform(named, lambda e: e["name"]))).alias("interface_languages"),
    )


def parsed_languages(pruned: DataFrame, markers: bool = False) -> DataFrame:
    """(appid, full_audio_languages, interface_languages) per document.

    ``markers=False`` is the literal parse of ``parse_languages``;
    ``markers=True`` reads stars and bold names as audio markers.
    """
    parse = parse_languages_marked if markers else parse_languages
    return pruned.select("appid", parse("supported_languages").alias("_l")).select("appid", "_l.*")


def clean_documents(pruned: DataFrame) -> DataFrame:
    """Pruned documents with ``supported_languages`` replaced by its parsed lists."""
    return pruned.withColumn("supported_languages", parse_languages("supported_languages"))


def number_arrivals(docs: DataFrame, order: list[str], name: str = "ingest_seq", chunk_size: int = 1000) -> DataFrame:
    """Dense arrival number 0, 1, 2, ... in ``order`` plus ``chunk = number div chunk_size``."""
    numbered = with_dense_index(docs, order, name)
    return numbered.withColumn("chunk", F.floor(F.col(name) / F.lit(chunk_size)).cast("bigint"))


def first_document_per_game(collection: DataFrame, key: str = "steam_appid", order: str = "ingest_seq") -> DataFrame:
    """The whole document with the smallest arrival number per non-null game id."""
    return first_of_repeated(collection.where(F.col(key).isNotNull()), key, [order])


def duplicate_keys(collection: DataFrame, key: str = "steam_appid") -> DataFrame:
    """Non-null ids stored more than once: (key, count)."""
    return (
        collection.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def duplicate_groups(collection: DataFrame, key: str = "steam_appid", order: str = "ingest_seq") -> DataFrame:
    """Per repeated id: (key, count, docs = arrival numbers ascending, n_deleted = count - 1).

    Repeated ids are found with a map-side-combined count first, so arrival
    lists are only built for ids that really repeat.
    """
    repeated = duplicate_keys(collection, key).select(key)
    rows = collection.join(repeated, key, "left_semi")
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list(F.col(order).cast("bigint"))).alias("docs"),
    ).select(key, "count", "docs", (F.col("count") - 1).alias("n_deleted"))


def flatten_grouped_documents(files: DataFrame, text_col: str = "value") -> DataFrame:
    """Document texts of files holding one JSON object whose values are lists of documents.

    The lists are concatenated in member order; members that are not lists
    are ignored.  Columns: source (the file, when ``files`` has a ``source``
    column), position, document (JSON text).
    """
    groups = F.map_values(members(text_col))
    lists = F.filter(F.transform(groups, lambda v: F.from_json(v, "array<string>")), lambda a: a.isNotNull())
    return files.select(
        F.col("source") if "source" in files.columns else F.lit(None).cast("string").alias("source"),
        F.posexplode(F.flatten(lists)).alias("position", "document"),
    )
