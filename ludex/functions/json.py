"""JSON shape tests that keep parsing on the JVM.

``from_json`` with a ``map<string,string>`` schema returns each top-level
member as text (nested values as their raw JSON), so one parse answers both
"is it an object" and "which members does it have".  Type tests that need to
tell a JSON string from a JSON number use the VARIANT parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEMBERS = "map<string,string>"


def members(col: Column | str) -> Column:
    """Top-level members of a JSON object as text; null when not an object or not JSON."""
    return F.from_json(_c(col), MEMBERS)


def is_valid_json(col: Column | str) -> Column:
    """True when the whole text is one JSON value (``null`` included).

    The parser reads the first value of a text and accepts single quotes; as
    the only element of a list, a text with anything after its value fails.
    Repeated keys are valid.
    """
    alone = F.from_json(F.concat(F.lit("["), _c(col), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def variant_kind(variant: Column, path: str) -> Column:
    """Variant type name (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``ARRAY<...>``) at a path."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def text_int(col: Column | str) -> Column:
    """Integer value of a JSON member text: numbers and numeric strings; else null."""
    return _c(col).try_cast("bigint")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
