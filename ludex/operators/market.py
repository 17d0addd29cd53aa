"""Market reports over the wide game table: by genre and year, by studio, and by tag and year.

A game with several genres, studios or tags counts in full for each of them,
and once however often it lists one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.reports import rated_pct
from ludex.operators.trends import released_games

ROLES = {"developer": "developers", "publisher": "publishers"}


def _named(names: Column) -> Column:
    """The distinct names of a list, without null and '' (an empty list for null)."""
    used = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    return F.coalesce(F.array_distinct(used), F.array().cast("array<string>"))


def genre_market(overall: DataFrame, games: DataFrame) -> DataFrame:
    """Games, prices, ratings and revenue per genre and release year, with subtotals.

    ``level`` says what a row groups by: genre_year, genre, year or all.  Games
    without a genre count in the last two, games without a date have a null
    year.  The median keeps one count per distinct price, which are whole cents.
    """
    # every game has one entry without a genre, which the levels 'year' and 'all' count
    entry = "struct<by_genre:boolean,genre:string>"
    none = F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(None).cast("string").alias("genre")).cast(entry))
    genres = F.transform(_named(F.col("genres.description")), lambda g: F.struct(F.lit(True), g).cast(entry))
    entries = games.select("steam_appid", F.inline(F.concat(none, genres)))
    facts = overall.where(~F.col("coming_soon")).select(
        "steam_appid",
        F.year("release_date").alias("release_year"),
        "is_free",
        F.when(~F.col("is_free"), F.col("price_usd")).alias("price"),
        rated_pct().alias("pct"),
        "revenue",
    )
    groups = facts.join(entries, "steam_appid").groupingSets(
        [["by_genre", "genre", "release_year"], ["by_genre", "genre"]], "by_genre", "genre", "release_year"
    )
    report = groups.agg(
        F.grouping("release_year").alias("all_years"),
        F.count(F.lit(1)).alias("games"),
        F.count_if("is_free").alias("free_games"),
        F.median("price").alias("median_price_usd"),
        F.avg("pct").alias("mean_positive_pct"),
        F.sum("revenue").alias("revenue_usd"),
    )
    by_year = F.col("all_years") == 0
    level = (
        F.when(F.col("by_genre") & by_year, "genre_year").when(F.col("by_genre"), "genre").when(by_year, "year").otherwise("all")
    )
    return report.select(
        level.alias("level"), "genre", "release_year", "games", "free_games", "median_price_usd", "mean_positive_pct", "revenue_usd"
    )


def studio_portfolios(overall: DataFrame, games: DataFrame) -> DataFrame:
    """Catalogue size, release span, revenue and best-selling game of every developer and publisher.

    ``revenue_share`` is the studio's part of the revenue of all games, each counted once.
    """
    names = [F.struct(F.lit(role).alias("role"), _named(F.col(col)).alias("studios")) for role, col in ROLES.items()]
    roles = games.select("steam_appid", F.inline(F.array(*names)))
    credited = roles.select("steam_appid", "role", F.explode("studios").alias("studio"))
    # nulls sort lowest, and of equal revenues the smallest id has the largest complement
    best = F.struct("revenue", F.bitwise_not("steam_appid"))
    studios = credited.join(overall.select("steam_appid", "release_date", "revenue"), "steam_appid").groupBy("role", "studio").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.sum("revenue").alias("revenue_usd"),
        F.max_by("steam_appid", best).alias("top_appid"),
    )
    market = overall.agg(F.sum("revenue").alias("_market"), F.lit(1).alias("_all"))
    return studios.withColumn("_all", F.lit(1)).join(F.broadcast(market), "_all").select(
        "role", "studio", "games", "first_release", "last_release", "revenue_usd",
        F.try_divide("revenue_usd", "_market").alias("revenue_share"), "top_appid",
    )


def tag_year_shares(overall: DataFrame, tags: DataFrame) -> DataFrame:
    """Every tag's share of each year's tagged releases and its change from the year before.

    Each tag has a row for every year with a tagged release; the years are few,
    so a tag's counts fit in one map.
    """
    tagged = tags.where(F.col("tag").isNotNull()).select("steam_appid", "tag")
    released = released_games(overall)
    counts = tagged.join(released, "steam_appid").groupBy("tag", "release_year").agg(F.count(F.lit(1)).alias("games"))
    per_tag = counts.groupBy("tag").agg(_by_year("games").alias("_games"), F.lit(1).alias("_all"))
    totals = released.join(tagged, "steam_appid", "left_semi").groupBy("release_year").agg(F.count(F.lit(1)).alias("total"))
    years = totals.agg(_by_year("total").alias("_totals"), F.lit(1).alias("_all"))
    grid = per_tag.join(F.broadcast(years), "_all").select(
        "tag", "_games", "_totals", F.explode("_totals").alias("release_year", "_total")
    )

    def games_in(year: Column) -> Column:
        return F.coalesce(F.try_element_at("_games", year), F.lit(0))

    before = F.col("release_year") - 1
    share = games_in(F.col("release_year")) / F.col("_total")
    return grid.select(
        "release_year",
        "tag",
        games_in(F.col("release_year")).alias("games"),
        share.alias("share"),
        (share - F.try_divide(games_in(before), F.try_element_at("_totals", before))).alias("share_change"),
    )


def _by_year(count: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("release_year", count)))
