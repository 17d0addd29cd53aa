"""Price periods of every game, from repeated detail responses.

A game may hold a large share of all responses, so runs of equal prices are
found within each day first (the service's request limit bounds a day), and
only those runs are joined up per game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.as_of import with_last_value
from ludex.operators.details import SUCCESS, classify_responses
from ludex.operators.documents import prune_documents
from ludex.operators.ordering import computed_once
from ludex.operators.pricing import convert_to_usd, with_price_usd, with_revenue
from ludex.operators.stats import owners_columns, project_stats, qualifying_responses
from ludex.operators.tables import pricing_info

PRICE_FIELDS = ["is_free", "currency", "discount_percent", "initial_price", "final_price"]


def returned_games(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The classified responses, whatever their attempt, that returned the document of a game with an id."""
    answered = computed_once(classify_responses(responses.where(F.col("http_status") == 200), carry=carry))
    return answered.where((F.col("status") == SUCCESS) & F.col("doc_appid").isNotNull())


def observed_prices(responses: DataFrame) -> DataFrame:
    """(steam_appid, price, requested_at, response_id) of every response that returned a game."""
    asked = ["requested_at", "response_id"]
    games = returned_games(responses, carry=asked)
    priced = pricing_info(prune_documents(games, keep=["steam_appid", "is_free", "price_overview"], carry=asked), carry=asked)
    return priced.select("steam_appid", F.struct(*PRICE_FIELDS).alias("price"), *asked)


def _number_runs(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the runs of consecutive rows with an equal ``price`` from 0 within each key."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    starts = ~F.lag("price").over(ordered).eqNullSafe(F.col("price"))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_starts", starts.cast("int")).withColumn(name, (F.sum("_starts").over(so_far) - 1).cast("int")).drop("_starts")


def price_periods(observed: DataFrame) -> DataFrame:
    """One row per game and longest run of responses with the same price, in order of request.

    Copies of a response count once.  ``valid_to`` is the start of the next
    period, null for the last.
    """
    by_day = observed.withColumn("day", F.to_date("requested_at"))
    in_order = Window.partitionBy("steam_appid", "day").orderBy("requested_at", "response_id")
    copy = F.lag("response_id").over(in_order) == F.col("response_id")
    once = by_day.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    daily = _number_runs(once, ["steam_appid", "day"], ["requested_at", "response_id"], "run").groupBy("steam_appid", "day", "run").agg(
        F.min("requested_at").alias("valid_from"), F.count(F.lit(1)).alias("observations"), F.first("price").alias("price")
    )
    periods = _number_runs(daily, ["steam_appid"], ["day", "run"], "period").groupBy("steam_appid", "period").agg(
        F.min("valid_from").alias("valid_from"), F.sum("observations").alias("observations"), F.first("price").alias("price")
    )
    following = F.lead("valid_from").over(Window.partitionBy("steam_appid").orderBy("period"))
    return periods.select("steam_appid", "period", "valid_from", following.alias("valid_to"), "price.*", "observations")


def _converted(observed: DataFrame, rates: DataFrame) -> DataFrame:
    """Observed prices as flat rows, in US cents where the currency has a rate."""
    flat = observed.select("steam_appid", "requested_at", "response_id", "price.currency", F.col("price.final_price").alias("price_final"))
    return convert_to_usd(flat, rates)


def dollar_prices(observed: DataFrame, rates: DataFrame) -> DataFrame:
    """(requested_at, price_usd) of every response with a price above 0; copies of a response count once."""
    once = observed.where("price.final_price > 0").dropDuplicates(["response_id"])
    return with_price_usd(_converted(once, rates)).select("requested_at", "price_usd")


def priced_statistics(responses: DataFrame, observed: DataFrame, rates: DataFrame) -> DataFrame:
    """Owners of each statistics response and the price that its game had then, with the revenue that both give.

    The price is that of the game's last detail response requested at or before the statistics, also if it had none.
    """
    told = project_stats(qualifying_responses(responses).dropDuplicates(["response_id"]))
    owners = told.select("response_id", "steam_appid", "fetched_at", owners_columns("owners", "mid")["owners_estimate"].alias("owners"))
    asked = _converted(observed, rates).withColumnRenamed("response_id", "asked_id")
    joined = with_last_value(owners, asked, "steam_appid", "fetched_at", "requested_at", "asked_id", "_last")
    priced = joined.select(*owners.columns, F.col("_last.requested_at").alias("priced_at"), "_last.currency", "_last.price_final")
    return with_revenue(with_price_usd(priced))
