"""The five normalised game tables and their checks.

Input is the deduplicated collection restricted to ``type = 'game'``
(case-sensitive).  Array positions replace surrogate row ids, so no table
needs a global sort.  Defaults apply to absent and null values alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.functions.dates import parse_store_date
from ludex.operators.documents import parse_languages
from ludex.operators.ordering import ranked_top

NA = "N/A"
TABLE_NAMES = ["overall_info", "pricing_info", "gametype_info", "language_info", "content_info"]
POSITION_COLUMNS = {
    "overall_info": [],
    "pricing_info": [],
    "gametype_info": ["category_pos"],
    "gametype_info_all": ["category_pos", "genre_pos"],
    "language_info": ["pos"],
    "content_info": [],
}


def games_only(documents: DataFrame) -> DataFrame:
    """Documents whose type is exactly ``game``."""
    return documents.where(F.col("type") == F.lit("game"))


def _studios(col: str):
    return F.coalesce(F.array_join(F.col(col), ", "), F.lit(NA))


def _overall_columns() -> dict:
    return {
        "steam_appid": F.col("steam_appid"),
        "type": F.col("type"),
        "name": F.coalesce("name", F.lit(NA)),
        "release_date": parse_store_date(F.col("release_date.date")),
        "coming_soon": F.coalesce(F.col("release_date.coming_soon"), F.lit(False)),
        "about_the_game": F.coalesce("about_the_game", F.lit(NA)),
        "developers": _studios("developers"),
        "publishers": _studios("publishers"),
    }


def _pricing_columns() -> dict:
    return {
        "steam_appid": F.col("steam_appid"),
        "is_free": F.coalesce("is_free", F.lit(False)),
        "currency": F.coalesce(F.col("price_overview.currency"), F.lit(NA)),
        "discount_percent": F.coalesce(F.col("price_overview.discount_percent"), F.lit(0).cast("bigint")),
        "initial_price": F.col("price_overview.initial"),
        "final_price": F.col("price_overview.final"),
    }


def overall_info(games: DataFrame) -> DataFrame:
    """General information per game: parsed release date, studios joined as text."""
    return games.select(*[c.alias(n) for n, c in _overall_columns().items()])


def pricing_info(games: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Price block per game in hundredths of the currency unit, no conversion; ``carry`` names columns to keep."""
    return games.select(*[c.alias(n) for n, c in _pricing_columns().items()], *carry)


def game_facts(games: DataFrame) -> DataFrame:
    """Overall-information and pricing columns of each game from one projection (no join)."""
    cols = {**_overall_columns(), **_pricing_columns()}
    keep = ["steam_appid", "name", "release_date", "coming_soon", "is_free", "currency", "final_price"]
    return games.select(*[cols[n].alias(n) for n in keep])


def _usable_genre_id(col):
    return col.isNotNull() & ~col.isin("", "0")


def gametype_info(games: DataFrame, genres: str = "last") -> DataFrame:
    """One row per category, paired with the last genre (``genres='last'``) or every genre (``'all'``).

    Rows whose category id is null or 0 are dropped; so are games lacking
    either list, and (for ``'last'``) games whose last genre id is null, ''
    or '0'.  With ``'all'`` each pair with an unusable genre id is dropped.
    """
    base = games.select(
        "steam_appid", "categories", "genres", F.col("recommendations.total").alias("total_recommendations")
    ).where((F.size("categories") > 0) & (F.size("genres") > 0))
    cats = base.select("*", F.posexplode("categories").alias("category_pos", "_cat"))
    cats = cats.where(F.col("_cat.id").isNotNull() & (F.col("_cat.id") != 0))
    if genres == "last":
        last = F.element_at("genres", -1)
        rows = cats.withColumn("_genre", last).where(_usable_genre_id(F.col("_genre.id")))
        return rows.select(
            "steam_appid",
            F.col("category_pos").cast("int"),
            F.col("_cat.id").alias("category_id"),
            F.col("_cat.description").alias("category_description"),
            F.col("_genre.id").try_cast("bigint").alias("genre_id"),
            F.col("_genre.description").alias("genre_description"),
            "total_recommendations",
        )
    if genres != "all":
        raise ValueError("genres must be 'last' or 'all'")
    pairs = cats.select("*", F.posexplode("genres").alias("genre_pos", "_genre")).where(_usable_genre_id(F.col("_genre.id")))
    return pairs.select(
        "steam_appid",
        F.col("category_pos").cast("int"),
        F.col("_cat.id").alias("category_id"),
        F.col("_cat.description").alias("category_description"),
        F.col("_genre.id").try_cast("bigint").alias("genre_id"),
        F.col("_genre.description").alias("genre_description"),
        "total_recommendations",
        F.col("genre_pos").cast("int"),
    )


def language_info(games: DataFrame, include_audio: bool = False) -> DataFrame:
    """One row per interface-language entry (position from 0); audio-only names are not included."""
    field = games.schema["supported_languages"].dataType
    parsed_col = F.col("supported_languages") if isinstance(field, StructType) else parse_languages("supported_languages")
    parsed = games.select("steam_appid", parsed_col.alias("_l"))
    langs = F.col("_l.interface_languages")
    if include_audio:
        langs = F.concat(langs, F.col("_l.full_audio_languages"))
    return parsed.select("steam_appid", F.posexplode(langs).alias("pos", "interface_languages")).select(
        "steam_appid", F.col("pos").cast("int"), "interface_languages"
    )


def content_info(games: DataFrame) -> DataFrame:
    """One age-rating row per game; null where any enclosing level is missing."""
    return games.select(
        "steam_appid",
        F.col("ratings.esrb.rating").alias("esrb_rating"),
        F.col("ratings.esrb.descriptors").alias("esrb_descriptors"),
        F.col("ratings.pegi.rating").alias("pegi_rating"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def coverage_report(children: dict[str, DataFrame], overall: DataFrame) -> DataFrame:
    """(table_name, unique_games, total_games, games_lost) for child tables against the game table."""
    games = overall.agg(F.count(F.lit(1)).cast("bigint").alias("total_games"))
    parts = [
        df.agg(F.count_distinct("steam_appid").cast("bigint").alias("unique_games"))
        .select(F.lit(name).alias("table_name"), "unique_games", F.lit(1).alias("_all"))
        for name, df in children.items()
    ]
    # one row for each table, even without games, joined to the one row of the game count
    counted = reduce(DataFrame.unionByName, parts).join(games.withColumn("_all", F.lit(1)), "_all").drop("_all")
    return counted.withColumn("games_lost", F.col("total_games") - F.col("unique_games"))


def as_json_rows(table: DataFrame) -> DataFrame:
    """(steam_appid, row_json) with every column of the row as one JSON object (nulls kept)."""
    return table.select("steam_appid", F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row_json"))


def lookup_by_id(tables: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Rows of each table for the ids in ``ids`` (steam_appid): (table_name, steam_appid, row_json)."""
    parts = [as_json_rows(df.join(ids, "steam_appid", "left_semi")).select(F.lit(name).alias("table_name"), "steam_appid", "row_json")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def preview(table: DataFrame, n: int, positions: list[str]) -> DataFrame:
    """The first ``n`` rows by (steam_appid, positions) as (rank, steam_appid, row_json)."""
    order = [F.col("steam_appid").asc_nulls_last()] + [F.col(p).asc_nulls_last() for p in positions]
    top = ranked_top(table, n, order)
    return top.select(
        "rank", "steam_appid", F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row_json")
    )
