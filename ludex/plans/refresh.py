"""Game tables that are kept current from new responses, without building them anew.

The five normalised tables, and the table ``sources`` of the response behind each game's document, are dealt into
parts by game.  A refresh finds the games that a newer response describes and writes only their parts again, as files
of a new version.  The list of parts, with the version of each, is written last: until it is complete, readers see
the tables as they were, and a stopped refresh is redone under the same number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import tables
from ludex.operators.documents import prune_documents
from ludex.operators.ordering import computed_once, first_per_key
from ludex.operators.price_history import returned_games
from ludex.plans.jobs import committed_runs, write_run
from ludex.sources.files import path_exists, run_concurrently

PARTS = 32
ASKED = ["requested_at", "response_id"]
PART_LIST = "part int, version int"
TABLES = {
    "sources": "steam_appid bigint, requested_at timestamp, response_id bigint",
    "overall_info": "steam_appid bigint, type string, name string, release_date date, coming_soon boolean, about_the_game string, developers string, publishers string",
    "pricing_info": "steam_appid bigint, is_free boolean, currency string, discount_percent bigint, initial_price bigint, final_price bigint",
    "gametype_info": "steam_appid bigint, category_pos int, category_id bigint, category_description string, "
    "genre_id bigint, genre_description string, total_recommendations bigint",
    "language_info": "steam_appid bigint, pos int, interface_languages string",
    "content_info": "steam_appid bigint, esrb_rating string, esrb_descriptors string, pegi_rating string",
}


def _tables_of(games: DataFrame) -> dict[str, DataFrame]:
    """The tables' rows of some games, from one pruned document each."""
    return {
        "sources": games.select(F.col("doc_appid").alias("steam_appid"), *ASKED),
        "overall_info": tables.overall_info(games),
        "pricing_info": tables.pricing_info(games),
        "gametype_info": tables.gametype_info(games),
        "language_info": tables.language_info(games),
        "content_info": tables.content_info(games),
    }


def _versions(spark: SparkSession, folder: str, version: int | None = None) -> dict[int, int]:
    """The version of each part, as of the last refresh or of a given one; empty before the first."""
    listed = os.path.join(folder, "parts")
    done = committed_runs(spark, listed)
    if not done:
        return {}
    chosen = done[-1] if version is None else version
    return {r["part"]: r["version"] for r in spark.read.schema(PART_LIST).parquet(os.path.join(listed, f"run={chosen}")).collect()}


def game_table(spark: SparkSession, folder: str, name: str, version: int | None = None, parts: list[int] | None = None) -> DataFrame:
    """A table as of the last refresh or of a given one; ``parts`` limits it to some parts."""
    wanted = {p: v for p, v in _versions(spark, folder, version).items() if parts is None or p in parts}
    return _read_parts(spark, folder, name, wanted)


def _read_parts(spark: SparkSession, folder: str, name: str, versions: dict[int, int]) -> DataFrame:
    """The rows of a table in the given parts, each of its given version."""
    paths = [os.path.join(folder, f"version={v}", name, f"part={p}") for p, v in versions.items()]
    # a part without rows has no folder
    found = [path for path in paths if path_exists(spark, path)]
    return spark.read.schema(TABLES[name]).parquet(*found) if found else spark.createDataFrame([], TABLES[name])


def refresh_game_tables(responses: DataFrame, folder: str, parts: int = PARTS) -> int:
    """Bring the tables below ``folder`` up to date with some responses; returns the number of games that changed.

    A game's document is that of its latest response by request time, then response id; responses may come in any
    order and again.  The first call builds the tables, in ``parts`` parts.
    """
    spark = responses.sparkSession
    versions = _versions(spark, folder)
    part = F.pmod(F.xxhash64("doc_appid"), F.lit(len(versions) or parts)).cast("int")
    changed = first_per_key(returned_games(responses, carry=ASKED), ["doc_appid"], [F.desc(c) for c in ASKED])
    if versions:
        known = _read_parts(spark, folder, "sources", versions).select(F.col("steam_appid").alias("doc_appid"), F.struct(*ASKED).alias("_known"))
        newer = F.col("_known").isNull() | (F.struct(*ASKED) > F.col("_known"))
        changed = changed.join(known, "doc_appid", "left").where(newer)
    # each document is parsed here, once for all tables
    changed = computed_once(prune_documents(changed.withColumn("part", part), carry=["doc_appid", *ASKED, "part"]))

    version = max(committed_runs(spark, os.path.join(folder, "parts")), default=-1) + 1
    changes = os.path.join(folder, "changes")
    write_run(changed, changes, version)
    changed = spark.read.schema(changed.schema).parquet(os.path.join(changes, f"run={version}"))
    counts = {r["part"]: r["count"] for r in changed.groupBy("part").count().collect()}
    if versions and not counts:
        return 0

    replaced = changed.select(F.col("doc_appid").alias("steam_appid"))

    def write(name: str, rows: DataFrame) -> None:
        if versions:
            stored = _read_parts(spark, folder, name, {p: versions[p] for p in counts})
            rows = stored.join(replaced, "steam_appid", "left_anti").select(*rows.columns).unionByName(rows)
        home = F.pmod(F.xxhash64("steam_appid"), F.lit(len(versions) or parts)).cast("int")
        current = rows.withColumn("part", home).hint("rebalance", "part")
        current.write.mode("overwrite").partitionBy("part").parquet(os.path.join(folder, f"version={version}", name))

    run_concurrently({name: (lambda name=name, rows=rows: write(name, rows)) for name, rows in _tables_of(changed).items()})
    listed = {p: version for p in range(parts)} if not versions else versions | {p: version for p in counts}
    write_run(spark.createDataFrame(list(listed.items()), PART_LIST).coalesce(1), os.path.join(folder, "parts"), version)
    return sum(counts.values())


def changed_games(spark: SparkSession, folder: str, since: int = 0) -> DataFrame:
    """Every game of the tables, with what happened to it since version ``since``: 'added', 'updated' or 'kept'."""
    versions = _versions(spark, folder)
    table = lambda name: _read_parts(spark, folder, name, versions)
    before = game_table(spark, folder, "sources", since).select("steam_appid", F.col("response_id").alias("_before"))
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_before") != F.col("response_id"), "updated").otherwise("kept")
    current = table("sources").join(before, "steam_appid", "left").select("steam_appid", change.alias("change"), "response_id")
    rows = lambda name, count: table(name).groupBy("steam_appid").agg(F.count(F.lit(1)).alias(count))
    return (
        current.join(table("overall_info").select("steam_appid", "name", "release_date"), "steam_appid")
        .join(table("pricing_info").select("steam_appid", "currency", "final_price"), "steam_appid")
        .join(rows("gametype_info", "category_rows"), "steam_appid", "left")
        .join(rows("language_info", "language_rows"), "steam_appid", "left")
        .fillna(0, ["category_rows", "language_rows"])
    )
