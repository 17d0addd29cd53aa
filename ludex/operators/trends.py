"""Yearly language trends of released games.

A released game is not marked coming soon and is dated in
[2010-01-01, 2025-01-01).  Counts are of language *rows*, so a game listing a
language twice counts twice.  The "uncommon" trend leaves out the six most
common languages and ranks the rest by the number of years they appear in
(or by total rows with ``by='games'``).
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.ordering import computed_once, ranked_top

# The six most common interface languages, left out of the uncommon trend.
COMMON_LANGUAGES = ["English", "French", "Italian", "German", "Spanish - Spain", "Spanish - Latin America"]

RELEASE_START = dt.date(2010, 1, 1)
RELEASE_END = dt.date(2025, 1, 1)


def released_games(overall: DataFrame, start: dt.date = RELEASE_START, end: dt.date = RELEASE_END) -> DataFrame:
    """(steam_appid, release_year) of games dated in [start, end) that are not marked coming soon."""
    dated = (F.col("release_date") >= F.lit(start)) & (F.col("release_date") < F.lit(end))
    return overall.where(~F.col("coming_soon") & dated).select("steam_appid", F.year("release_date").cast("int").alias("release_year"))


def released_game_languages(
    overall: DataFrame,
    languages: DataFrame,
    exclude: Iterable[str] = (),
    start: dt.date = RELEASE_START,
    end: dt.date = RELEASE_END,
) -> DataFrame:
    """Language rows of released games with their release year, minus excluded names."""
    rows = languages.join(released_games(overall, start, end), "steam_appid")
    names = list(exclude)
    if names:
        rows = rows.where(~F.coalesce(F.col("supported_language").isin(names), F.lit(False)))
    return rows.select("steam_appid", "pos", "piece", "release_year", "supported_language")


def language_year_counts(released: DataFrame) -> DataFrame:
    """(release_year, supported_language, game_count) over rows with a language."""
    return (
        released.where(F.col("supported_language").isNotNull())
        .groupBy("release_year", "supported_language")
        .agg(F.count(F.lit(1)).alias("game_count"))
    )


def drop_languages(counts: DataFrame, names: Iterable[str] = COMMON_LANGUAGES) -> DataFrame:
    """Yearly counts without the given languages (the uncommon trend's input).

    Counting excludes nothing but whole (year, language) groups, so dropping
    names from the counts equals counting without them.
    """
    return counts.where(~F.col("supported_language").isin(list(names)))


def top_languages(counts: DataFrame, k: int = 15, by: str = "years") -> DataFrame:
    """(rank, supported_language, years, first_year, total) ranked by years present or by total."""
    if by not in ("years", "games"):
        raise ValueError("by must be 'years' or 'games'")
    per_lang = counts.groupBy("supported_language").agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        F.min("release_year").cast("int").alias("first_year"),
        F.sum("game_count").cast("bigint").alias("total"),
    )
    primary = F.col("years").desc() if by == "years" else F.col("total").desc()
    order = [primary, F.col("first_year").asc(), F.col("supported_language").asc()]
    return ranked_top(per_lang, k, order).select("rank", "supported_language", "years", "first_year", "total")


def keep_top_languages(counts: DataFrame, top: DataFrame) -> DataFrame:
    """Counts of the chosen languages only; ``top`` has at most k rows and is broadcast."""
    return counts.join(F.broadcast(top.select("supported_language")), "supported_language", "left_semi").select(
        "release_year", "supported_language", "game_count"
    )


def language_columns(counts: DataFrame) -> list[str]:
    """Every counted language in order of name: each is to be a column, so the plan has to know them all."""
    return [r[0] for r in counts.select("supported_language").distinct().orderBy("supported_language").collect()]


def language_year_pivot(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Year by language matrix, one column per given language in the given order, gaps filled with 0.

    Column names ignore case, language names don't: of names that differ in
    case only, the second and later ones carry their number, as ``name (2)``.
    """
    if not languages:
        return counts.select("release_year").distinct().orderBy("release_year")
    seen: Counter[str] = Counter()
    labels = []
    for name in languages:
        seen[name.lower()] += 1
        labels.append(name if seen[name.lower()] == 1 else f"{name} ({seen[name.lower()]})")
    entries = F.map_from_entries(F.collect_list(F.struct("supported_language", "game_count")))
    by_year = counts.groupBy("release_year", "supported_language").agg(F.sum("game_count").alias("game_count")).groupBy("release_year").agg(entries.alias("_games"))
    # one list of counts for each year, in the order of the columns, which then only pick their place
    listed = F.transform(F.lit(languages), lambda name: F.coalesce(F.try_element_at("_games", name), F.lit(0)).cast("bigint"))
    years = computed_once(by_year.select("release_year", listed.alias("_listed")))
    return years.select("release_year", *[F.get("_listed", F.lit(i)).alias(label) for i, label in enumerate(labels)]).orderBy("release_year")


def trend_endpoints(trend: DataFrame, top: DataFrame) -> DataFrame:
    """Each chosen language's count in the latest year of the trend (0 when absent); empty trend, no rows."""
    last = trend.agg(F.max("release_year").alias("last_year")).first()["last_year"]
    spark = trend.sparkSession
    if last is None:
        return spark.createDataFrame([], "release_year int, supported_language string, game_count bigint")
    that_year = trend.where(F.col("release_year") == F.lit(last)).select("supported_language", "game_count")
    return top.select("supported_language").join(that_year, "supported_language", "left").select(
        F.lit(last).cast("int").alias("release_year"),
        "supported_language",
        F.coalesce("game_count", F.lit(0)).cast("bigint").alias("game_count"),
    )
