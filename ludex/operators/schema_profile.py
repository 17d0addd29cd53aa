"""Which fields documents really have: every path with its types, how common it is and when it first appeared.

Documents nest to any depth, which no built-in expression walks; so batches of them are read in Python, each reduced
to one row per path and type before anything is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.dates import utc_day

PATHS = "path string, type string, documents bigint, first_day date"
_TYPES = {dict: "object", list: "list", str: "text", bool: "boolean", int: "number", float: "number", type(None): "null"}


class Path:
    """A path within documents: the paths below it by key, and how many documents have which type there since when."""

    def __init__(self, name: str | None, known: dict[str | None, Path]):
        self.name, self.known = name, known
        self.below: dict[str, Path] = {}
        self.elements: Path | None = None
        self.seen: dict[str, list] = {}  # by type: documents, first day, number of the last document
        known[name] = self

    def key(self, key: str) -> Path:
        """The path of a key; different keys may lead to one, as ``a.b`` does and ``b`` below ``a``."""
        name = key if self.name is None else f"{self.name}.{key}"
        found = self.below[key] = self.known.get(name) or Path(name, self.known)
        return found

    def element(self) -> Path:
        """The path of the elements of a list."""
        name = f"{self.name or ''}[]"
        self.elements = self.known.get(name) or Path(name, self.known)
        return self.elements


def count_paths(document: object, number: int, day: object, top: Path) -> None:
    """Count every path and type within a JSON value once: keys joined with ``.``, ``[]`` for elements of a list."""
    left = [(top, document)]
    while left:
        path, value = left.pop()
        kind = _TYPES[type(value)]
        entry = path.seen.get(kind)
        if entry is None:
            path.seen[kind] = [1, day, number]
        elif entry[2] != number:
            entry[0] += 1
            entry[2] = number
            if day < entry[1]:
                entry[1] = day
        if kind == "object":
            below = path.below
            left += [(below.get(key) or path.key(key), v) for key, v in value.items()]
        elif kind == "list" and value:
            elements = path.elements or path.element()
            left += [(elements, v) for v in value]


def schema_profile(documents: DataFrame, text: str = "game_json", at: str = "requested_at") -> DataFrame:
    """(path, type, documents, share, first_day) over JSON objects given as text.

    A document counts once for each path and type, however many elements of a list have it.  The top has no row.
    """

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            top = Path(None, {})
            for number, (value, day) in enumerate(zip(batch["text"], batch["day"], strict=True)):
                count_paths(json.loads(value), number, day, top)
            found = [(p.name, kind, *entry[:2]) for p in top.known.values() for kind, entry in p.seen.items()]
            yield pd.DataFrame(found, columns=["path", "type", "documents", "first_day"])

    rows = documents.select(F.col(text).alias("text"), utc_day(at).alias("day"))
    counted = rows.mapInPandas(profile, PATHS).groupBy("path", "type").agg(
        F.sum("documents").alias("documents"), F.min("first_day").alias("first_day"))
    # one row per path and type: the window runs over that small set only
    everything = F.max(F.when(F.col("path").isNull(), F.col("documents"))).over(Window.partitionBy())
    return counted.withColumn("share", F.col("documents") / everything).where("path is not null").select(
        "path", "type", "documents", "share", "first_day")
