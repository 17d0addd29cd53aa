"""Release-date parsing and calendar days.

Store dates read like ``Mar 5, 2019``: an English three-letter month in any
case, a day of one or two digits, a comma and a four-digit year, where runs of
white space between the parts count as one space.  Anything else
(``5 Mar, 2019``, ``Coming soon``, ``Q3 2026``, ``Feb 30, 2019``) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import collapse_ws

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_STORE_DATE = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"


def parse_store_date(col: Column | str) -> Column:
    """Parse ``MMM d, yyyy`` store dates; null when the text is not such a date."""
    text = collapse_ws(F.col(col) if isinstance(col, str) else col)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(text, _STORE_DATE, 1)))
    day = F.regexp_extract(text, _STORE_DATE, 2)
    year = F.regexp_extract(text, _STORE_DATE, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    valid = text.rlike(_STORE_DATE) & (month > 0) & (year.cast("int") >= 1)
    return F.when(valid, F.try_to_date(iso, "yyyy-M-d"))


def utc_day(col: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col) if isinstance(col, str) else col) / 86_400).cast("int"))
