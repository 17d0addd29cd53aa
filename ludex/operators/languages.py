"""Language table: multi-line entries split into rows, aliases repaired, invalid names audited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import strip_ws
from ludex.operators.ordering import bounded_broadcast

LANGUAGE_COLUMNS = ["steam_appid", "pos", "piece", "supported_language"]


def split_multiline_languages(language_info: DataFrame, col: str = "interface_languages") -> DataFrame:
    """One trimmed row per line of each entry (piece from 0); empty lines stay, a null entry stays null."""
    exploded = language_info.select(
        "steam_appid", "pos", F.posexplode_outer(F.split(F.col(col), "\n")).alias("piece", "_line")
    )
    return exploded.select(
        "steam_appid",
        "pos",
        F.coalesce(F.col("piece"), F.lit(0)).cast("int").alias("piece"),
        strip_ws("_line").alias("supported_language"),
    )


def remap_languages(languages: DataFrame, aliases: DataFrame, col: str = "supported_language") -> DataFrame:
    """Replace names equal (case-sensitively) to a known alias with its valid name; row count unchanged."""
    small = bounded_broadcast(aliases.select(F.col("alias").alias("_alias"), F.col("language").alias("_valid")))
    joined = languages.join(small, languages[col] == small["_alias"], "left")
    return joined.withColumn(col, F.coalesce(F.col("_valid"), F.col(col))).select(*languages.columns)


def invalid_languages(languages: DataFrame, valid_names: DataFrame, col: str = "supported_language") -> DataFrame:
    """Rows whose non-null name is not exactly a valid name ('' is reported, null is not)."""
    names = bounded_broadcast(valid_names.select(F.col("language").alias("_valid")).distinct())
    rows = languages.where(F.col(col).isNotNull())
    return rows.join(names, rows[col] == names["_valid"], "left_anti")


def distinct_count(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Number of distinct non-null values of a column, compared exactly."""
    return df.agg(F.count_distinct(col).cast("bigint").alias(alias))


def language_support(games: DataFrame, listed: DataFrame, aliases: DataFrame, valid_names: DataFrame) -> DataFrame:
    """(steam_appid, supported_language, full_audio, known) for every language a game lists, aliases repaired.

    ``listed`` holds the interface and full-audio lists of each appid.  Names
    that are not valid stay, with ``known`` false.
    """
    names = F.array_union("interface_languages", "full_audio_languages")
    rows = games.select("steam_appid", "appid").join(listed, "appid").select(
        "steam_appid", "full_audio_languages", F.explode(names).alias("supported_language")
    ).select("steam_appid", "supported_language", F.expr("array_contains(full_audio_languages, supported_language)").alias("full_audio"))
    repaired = remap_languages(rows, aliases).groupBy("steam_appid", "supported_language").agg(F.bool_or("full_audio").alias("full_audio"))
    valid = bounded_broadcast(valid_names.select(F.col("language").alias("supported_language"), F.lit(True).alias("_valid")).distinct())
    return repaired.join(valid, "supported_language", "left").select(
        "steam_appid", "supported_language", "full_audio", F.coalesce("_valid", F.lit(False)).alias("known")
    )


def unknown_languages(support: DataFrame) -> DataFrame:
    """(supported_language, games) of the names that are not valid."""
    return support.where(~F.col("known")).groupBy("supported_language").agg(F.count(F.lit(1)).alias("games"))
