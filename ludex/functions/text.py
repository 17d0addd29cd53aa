"""Text expressions: Unicode white space, tokenising and trimming.

Spark's ``trim`` only removes ASCII spaces, so trimming and splitting use a
regular expression over the Unicode white-space class plus the four ASCII
separator controls (0x1C-0x1F) that Python's ``str.strip`` also removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's (?U)\s) plus file/group/record/unit separators.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_LEADING_OR_TRAILING_WS = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_WS_RUN = rf"(?U){WHITESPACE_CLASS}+"

# Word-cloud tokens: two or more letters, digits, underscores or apostrophes,
# not starting with an apostrophe.
CLOUD_TOKEN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']+"
DIGITS_ONLY = r"^\p{Nd}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_c(col), _LEADING_OR_TRAILING_WS, "")


def collapse_ws(col: Column | str) -> Column:
    """Replace every run of Unicode white space with a single space."""
    return F.regexp_replace(_c(col), _WS_RUN, " ")


def split_ws(col: Column | str) -> Column:
    """Split on runs of Unicode white space, dropping empty tokens."""
    return F.filter(F.split(_c(col), _WS_RUN), lambda t: t != F.lit(""))


def cloud_tokens(col: Column | str) -> Column:
    """Word-cloud tokens of a text: trailing 's removed, numbers dropped, lower-cased."""
    raw = F.regexp_extract_all(_c(col), F.lit(CLOUD_TOKEN), 0)
    no_possessive = F.transform(
        raw, lambda t: F.when(F.lower(t).endswith("'s"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)
    )
    words = F.filter(no_possessive, lambda t: ~t.rlike(DIGITS_ONLY))
    return F.transform(words, lambda t: F.lower(t))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
