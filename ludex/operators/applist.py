"""Application list: landed list pages to the table of valid, unique applications.

A page body is ``{"applist": {"apps": [{"appid": n, "name": s}, ...]}}``.  A
body that is not JSON or lacks ``applist.apps`` contributes no entries.  An
entry is valid when its name is present, non-null and not exactly ``''``
(white-space-only names are valid).  Per application id the first valid entry
in arrival order wins: page ``fetched_at``, then ``envelope_id``, then the
position in the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.json import is_valid_json
from ludex.operators.ordering import first_per_key
from ludex.schemas import APP_LIST_BODY, APP_LIST_ENTRY

# Arrival order of listed entries.
ARRIVAL = ["fetched_at", "envelope_id", "pos"]


def app_list_entries(envelopes: DataFrame) -> DataFrame:
    """All listed entries with their arrival position: (appid, name, fetched_at, envelope_id, pos).

    Entries are parsed one by one, so a malformed one doesn't cost its page the others.
    """
    valid = envelopes.where(is_valid_json("body"))
    parsed = valid.select("envelope_id", "fetched_at", F.from_json("body", APP_LIST_BODY).alias("page"))
    return parsed.select(
        "envelope_id", "fetched_at", F.posexplode(F.col("page.applist.apps")).alias("pos", "entry")
    ).withColumn("app", F.from_json("entry", APP_LIST_ENTRY)).select(
        F.col("app.appid").alias("appid"),
        F.col("app.name").alias("name"),
        "fetched_at",
        "envelope_id",
        "pos",
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    """Entries with a usable id and a name that is present and not exactly empty."""
    return entries.where(F.col("appid").isNotNull() & F.col("name").isNotNull() & (F.col("name") != F.lit("")))


def first_listings(valid: DataFrame) -> DataFrame:
    """The first valid entry of each appid in arrival order, with its arrival position."""
    return first_per_key(valid, ["appid"], ARRIVAL)


def unique_apps(valid: DataFrame) -> DataFrame:
    """One row per appid: the name of its first valid entry in arrival order."""
    return first_listings(valid).select("appid", "name")


def valid_apps(envelopes: DataFrame) -> DataFrame:
    """Landed pages to (appid, name), one row per valid application id."""
    return unique_apps(valid_entries(app_list_entries(envelopes)))


def unparsed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON."""
    return envelopes.where(~is_valid_json("body")).select("envelope_id", "fetched_at", "source_file")


def dedup_report(valid: DataFrame) -> DataFrame:
    """(original, unique, removed) for valid entries before and after keeping one per id."""
    counts = valid.agg(F.count(F.lit(1)).alias("original"), F.count_distinct("appid").alias("unique"))
    return counts.select(
        F.col("original").cast("bigint"),
        F.col("unique").cast("bigint"),
        (F.col("original") - F.col("unique")).cast("bigint").alias("removed"),
    )
