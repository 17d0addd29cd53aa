"""Player statistics: worklist, landed responses to statistics rows, owners and review ratio.

A statistics response qualifies when its status is 200 and its body is a JSON
object with at least one member.  Per worklist game the first qualifying
response by (fetched_at, response_id) gives its row, stamped with the
requested id.  Counts accept JSON integers and strings holding an integer;
``owners`` must be JSON text; ``tags`` is an object of tag -> votes, with an
empty list read as an empty map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.json import is_valid_json, members, text_int, variant_kind
from ludex.operators.ordering import first_per_key

COUNT_FIELDS = ["positive", "negative", "median_forever", "median_2weeks", "ccu"]
STATS_COLUMNS = ["steam_appid", "positive", "negative", "owners", "median_forever", "median_2weeks", "ccu", "tags"]


def stats_worklist(stored: DataFrame) -> DataFrame:
    """Games whose statistics should be fetched: one row per stored document, no deduplication."""
    name = F.from_json("game_json", "struct<name:string>")["name"]
    return stored.select(F.col("doc_appid").alias("steam_appid"), name.alias("name"))


def qualifying_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a non-empty JSON object body."""
    keys = F.coalesce(F.size(F.json_object_keys("body")), F.lit(0))
    return responses.where((F.col("http_status") == 200) & (keys > 0) & is_valid_json("body"))


def project_stats(responses: DataFrame) -> DataFrame:
    """The seven kept fields of each response body, by response (steam_appid is the requested id)."""
    staged = responses.select(
        "steam_appid", "fetched_at", "response_id",
        members("body").alias("_m"), F.try_parse_json("body").alias("_v"),
    )
    tags_kind = variant_kind(F.col("_v"), "$.tags")
    tags = (
        F.when(tags_kind.startswith("OBJECT"), F.try_variant_get(F.col("_v"), "$.tags", "map<string,bigint>"))
        .when(tags_kind.startswith("ARRAY") & (F.array_size(F.try_variant_get(F.col("_v"), "$.tags", "array<variant>")) == 0),
              F.create_map().cast("map<string,bigint>"))
    )
    owners = F.when(variant_kind(F.col("_v"), "$.owners") == F.lit("STRING"), F.col("_m")["owners"])
    cols = {f: text_int(F.col("_m")[f]).alias(f) for f in COUNT_FIELDS}
    return staged.select(
        "steam_appid", "fetched_at", "response_id",
        cols["positive"], cols["negative"], owners.alias("owners"),
        cols["median_forever"], cols["median_2weeks"], cols["ccu"], tags.alias("tags"),
    )


def stats_rows(responses: DataFrame, worklist: DataFrame) -> DataFrame:
    """One statistics row per distinct worklist game with a qualifying response."""
    # the worklist repeats a game once per stored copy: reduce it to distinct ids (combined map-side)
    wanted = worklist.select("steam_appid").where(F.col("steam_appid").isNotNull()).distinct()
    # reduce to one response per id first (partial, before any shuffle), then keep worklist ids
    first = first_per_key(qualifying_responses(responses), ["steam_appid"], ["fetched_at", "response_id"])
    return project_stats(first.join(wanted, "steam_appid", "left_semi")).select(*STATS_COLUMNS)


def stats_pending(worklist: DataFrame, stats: DataFrame) -> DataFrame:
    """Distinct worklist games without statistics, named by their first worklist row (nulls last)."""
    done = stats.select("steam_appid").distinct()
    # one row per game first (partial aggregation before the shuffle), then the anti join
    named = worklist.where(F.col("steam_appid").isNotNull()).groupBy("steam_appid").agg(F.min("name").alias("name"))
    return named.join(done, "steam_appid", "left_anti")


def stats_missing(worklist: DataFrame, stats: DataFrame) -> DataFrame:
    """Worklist rows whose id is absent from the statistics ledger; repeats stay."""
    return worklist.join(stats.select("steam_appid").distinct(), "steam_appid", "left_anti")


_RANGE = r"^([+-]?[0-9]+)\.\.([+-]?[0-9]+)$"


def owners_columns(owners="owners", bound: str = "mid") -> dict:
    """Column expressions (owners_low, owners_high, owners_estimate) for an owner-count text.

    Commas and spaces are removed; ``a..b`` gives a, b and the estimate a,
    (a + b) div 2 or b; a plain integer gives itself three times; anything
    else is null.
    """
    if bound not in ("low", "mid", "high"):
        raise ValueError("bound must be low, mid or high")
    text = F.regexp_replace(F.col(owners) if isinstance(owners, str) else owners, r"[, ]", "")
    is_range = text.rlike(_RANGE)
    low = F.when(is_range, F.regexp_extract(text, _RANGE, 1).try_cast("bigint")).otherwise(text.try_cast("bigint"))
    high = F.when(is_range, F.regexp_extract(text, _RANGE, 2).try_cast("bigint")).otherwise(text.try_cast("bigint"))
    both = low.isNotNull() & high.isNotNull()
    low, high = F.when(both, low), F.when(both, high)
    total = F.try_add(low, high)  # null where the sum is out of range
    # division by two without its remainder, exact for counts below 2**53
    mid = (total - total % F.lit(2)) / F.lit(2)
    estimate = {"low": low, "high": high, "mid": mid}[bound]
    return {"owners_low": low, "owners_high": high, "owners_estimate": estimate.cast("bigint")}


def owners_estimate(stats: DataFrame, bound: str = "mid") -> DataFrame:
    """Owner-count range text to (steam_appid, owners_low, owners_high, owners_estimate)."""
    cols = owners_columns("owners", bound)
    return stats.select("steam_appid", *[c.alias(n) for n, c in cols.items()])


def ratio_column():
    """positive / (positive + negative) as a fraction; null when a count is null or both are 0."""
    total = F.col("positive") + F.col("negative")
    return F.when(total != 0, F.col("positive").cast("double") / total.cast("double"))


def positive_ratio(stats: DataFrame) -> DataFrame:
    """(steam_appid, positive, negative, positive_ratio); null ratio without reviews."""
    return stats.select("steam_appid", "positive", "negative", ratio_column().alias("positive_ratio"))


def stats_summary(stats: DataFrame, bound: str = "mid") -> DataFrame:
    """(steam_appid, owners, positive, negative, positive_ratio) from one projection of the statistics."""
    return stats.select(
        "steam_appid", owners_columns("owners", bound)["owners_estimate"].alias("owners"),
        "positive", "negative", ratio_column().alias("positive_ratio"),
    )


def merge_stats(documents: DataFrame, stats: DataFrame) -> DataFrame:
    """Each document's id and name with its statistics; games without statistics stay."""
    return documents.select("steam_appid", "name").join(stats, "steam_appid", "left").select(
        "steam_appid", "name", *[c for c in STATS_COLUMNS if c != "steam_appid"]
    )
