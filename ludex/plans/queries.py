"""Named catalogue queries: each takes (spark, folder of landed tables) and returns a DataFrame.

Queries read the shared ``Catalogue`` of the folder, so layers computed for
one query are reused by the next.  Jobs whose point is writing (collection
runs, cleaning, table building, exports) run in a fresh folder of the
session's shared work area each time.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.config import new_run_dir
from ludex.operators import aliases, applist, bundles, details, distribution, documents, intervals, languages, market
from ludex.operators import price_history as prices
from ludex.operators import pricing, reports, schema_profile, similar, sketches, stats, tables, text_search, trends, words
from ludex.operators.ordering import by_repetition, computed_once
from ludex.plans import jobs, refresh
from ludex.plans.catalogue import Catalogue, catalogue
from ludex.schemas import GAME_FIELDS
from ludex.sources.files import run_concurrently
from ludex.sources.landed import read_landed
from ludex.streaming.ingest import detail_stream, stats_stream
from ludex.streaming.monitor import collector_sessions as session_stream
from ludex.streaming.monitor import request_rates

# ---------------------------------------------------------------- application list


def app_list_ingest(spark: SparkSession, src: str) -> DataFrame:
    """Valid applications, one per id, named by the first valid listing."""
    return catalogue(spark, src).app_list.select("appid", "name")


def app_list_dedup_report(spark: SparkSession, src: str) -> DataFrame:
    """Valid entries before and after keeping one per id."""
    return applist.dedup_report(catalogue(spark, src).app_list_valid_entries)


# ---------------------------------------------------------------- detail collection


def detail_attempt_resolution(spark: SparkSession, src: str) -> DataFrame:
    """The deciding response of each requested application."""
    return catalogue(spark, src).resolved


def detail_response_classify(spark: SparkSession, src: str) -> DataFrame:
    """Outcome status and returned document of each resolved request."""
    return catalogue(spark, src).classified.select("appid", "status", "doc_appid", "game_json")


def detail_ledger_build(spark: SparkSession, src: str) -> DataFrame:
    """Ledger rows of this run for listed ids not in the earlier ledger."""
    return catalogue(spark, src).new_ledger


def detail_games_store(spark: SparkSession, src: str) -> DataFrame:
    """Game documents stored by this run."""
    return catalogue(spark, src).stored.select("appid", "doc_appid", "landed_at", "game_json")


def pending_detail_ids(spark: SparkSession, src: str) -> DataFrame:
    """Listed ids still needing a request after this run: neither in the ledger nor among stored documents."""
    cat = catalogue(spark, src)
    processed = details.processed_ids(cat.full_ledger, cat.stored)
    return details.pending_ids(cat.app_list, processed).select("appid", "name")


def missing_detail_ids(spark: SparkSession, src: str) -> DataFrame:
    """Listed ids without a ledger row (earlier ledger plus this run)."""
    cat = catalogue(spark, src)
    return details.missing_ids(cat.app_list, cat.full_ledger).select("appid", "name")


def detail_ingest_progress(spark: SparkSession, src: str) -> DataFrame:
    """Stored games, ledger rows, listed ids and percent complete."""
    cat = catalogue(spark, src)
    return details.ingest_progress(cat.stored, cat.full_ledger, cat.app_list)


def detail_status_summary(spark: SparkSession, src: str) -> DataFrame:
    """Ledger rows per status after this run (earlier ledger plus new rows), with their share."""
    return details.status_summary(catalogue(spark, src).full_ledger)


def collect_game_details(spark: SparkSession, src: str, state_dir: str | None = None) -> DataFrame:
    """Whole detail-collection job, resuming from the state that ``state_dir`` holds; returns the full ledger."""
    cat = Catalogue(spark, src, state_dir or new_run_dir(spark, "collect-details"))
    return jobs.collect_game_details(
        spark, cat.landed("app_envelopes"), cat.landed("detail_responses"), cat.prior_ledger, cat.work_dir
    )


def request_rate_monitor(spark: SparkSession, src: str, state_dir: str | None = None) -> DataFrame:
    """Requests, rate-limited and failed ones per five minutes, from a stream of the landed files not read yet."""
    landed = os.path.join(src, "detail_responses.parquet*")
    return request_rates(spark, landed, state_dir or new_run_dir(spark, "request-rates"))


def price_history(spark: SparkSession, src: str) -> DataFrame:
    """The periods in which each game's price and discount stayed the same."""
    return prices.price_periods(catalogue(spark, src).observed_prices)


def collector_sessions(spark: SparkSession, src: str, state_dir: str | None = None) -> DataFrame:
    """The collector's working sessions between its pauses, from a stream of the landed files not read yet."""
    landed = os.path.join(src, "detail_responses.parquet*")
    return session_stream(spark, landed, state_dir or new_run_dir(spark, "collector-sessions"))


def discount_calendar(spark: SparkSession, src: str) -> DataFrame:
    """How many games are on sale at any moment: one row per span in which their number stays the same."""
    sales = price_history(spark, src).where("discount_percent > 0")
    return intervals.open_intervals(sales, "valid_from", "valid_to", "games_on_sale")


def price_at_statistics(spark: SparkSession, src: str) -> DataFrame:
    """Each statistics response with the last price seen before it, and the revenue that owners and price give."""
    cat = catalogue(spark, src)
    return prices.priced_statistics(cat.landed("stats_responses"), cat.observed_prices, cat.rates)


def daily_price_sketches(spark: SparkSession, src: str, out_dir: str | None = None) -> DataFrame:
    """Price quantiles of each day, week and month, from one small stored summary per day."""
    cat = catalogue(spark, src)
    folder = os.path.join(out_dir or new_run_dir(spark, "price-sketches"), "days")
    sketches.write_daily_sketches(prices.dollar_prices(cat.observed_prices, cat.rates), folder)
    return sketches.period_quantiles(spark, folder)


# ---------------------------------------------------------------- documents


def prune_game_documents(spark: SparkSession, src: str) -> DataFrame:
    """Stored documents reduced to the fifteen used fields."""
    return catalogue(spark, src).pruned


def parse_supported_languages(spark: SparkSession, src: str) -> DataFrame:
    """Sorted audio and interface language lists per stored document."""
    return documents.parsed_languages(catalogue(spark, src).pruned)


def parse_supported_languages_markers(spark: SparkSession, src: str) -> DataFrame:
    """Audio and interface languages read from the store's markers: starred or bold names have audio."""
    return documents.parsed_languages(catalogue(spark, src).pruned, markers=True)


def incremental_detail_ingest(spark: SparkSession, src: str, state_dir: str | None = None) -> DataFrame:
    """Ledger rows of the streaming detail collector, which takes the landed files it has not read yet."""
    cat = catalogue(spark, src)
    # the pattern finds a table that is one file as well as one that is a folder
    landed = os.path.join(src, "detail_responses.parquet*")
    return detail_stream(spark, landed, cat.app_list, cat.prior_ledger, state_dir or new_run_dir(spark, "detail-stream"))


def incremental_stats_ingest(spark: SparkSession, src: str, state_dir: str | None = None) -> DataFrame:
    """Statistics rows of the streaming statistics collector, which takes the landed files it has not read yet."""
    landed = os.path.join(src, "stats_responses.parquet*")
    return stats_stream(spark, landed, catalogue(spark, src).stats_worklist, state_dir or new_run_dir(spark, "stats-stream"))


def clean_game_details(spark: SparkSession, src: str, out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: pruned documents with parsed languages, written as a document file that replaces an earlier one."""
    cat = catalogue(spark, src)
    out = os.path.join(out_dir or new_run_dir(spark, "clean-details"), "documents")
    return jobs.clean_game_details(cat.stored, out).select("appid", *GAME_FIELDS)


def load_document_collection(spark: SparkSession, src: str) -> DataFrame:
    """Arrival number and chunk of every cleaned document in the loaded collection."""
    return catalogue(spark, src).collection.select("appid", "steam_appid", "ingest_seq", "chunk")


def document_schema_profile(spark: SparkSession, src: str) -> DataFrame:
    """Every path that returned documents have, with its types, how common it is and when it first appeared."""

    def returned(responses: DataFrame) -> DataFrame:
        answered = computed_once(details.classify_responses(responses, carry=["requested_at", "response_id"]))
        return answered.select("response_id", "requested_at", "game_json").where("game_json is not null")

    copied, single = by_repetition(read_landed(spark, src, "detail_responses").where("http_status = 200"), "response_id")
    return schema_profile.schema_profile(returned(copied).dropDuplicates(["response_id"]).union(returned(single)))


def dedup_game_documents(spark: SparkSession, src: str) -> DataFrame:
    """The first stored document per game id."""
    return catalogue(spark, src).deduped.select(*GAME_FIELDS, "ingest_seq", "appid")


def duplicate_game_keys(spark: SparkSession, src: str) -> DataFrame:
    """Game ids stored more than once in the collection."""
    return documents.duplicate_keys(catalogue(spark, src).collection)


def duplicate_game_groups(spark: SparkSession, src: str) -> DataFrame:
    """Arrival numbers of each repeated game id and how many copies go."""
    return documents.duplicate_groups(catalogue(spark, src).collection)


# ---------------------------------------------------------------- normalised tables


def overall_info_table(spark: SparkSession, src: str) -> DataFrame:
    """General information per game."""
    return catalogue(spark, src).overall_info


def pricing_info_table(spark: SparkSession, src: str) -> DataFrame:
    """Price block per game."""
    return catalogue(spark, src).pricing_info


def gametype_info_table(spark: SparkSession, src: str) -> DataFrame:
    """Categories paired with the last genre."""
    return catalogue(spark, src).gametype_info


def gametype_info_all_genres(spark: SparkSession, src: str) -> DataFrame:
    """Categories paired with every genre."""
    return tables.gametype_info(catalogue(spark, src).games, genres="all")


def language_info_table(spark: SparkSession, src: str) -> DataFrame:
    """Interface-language entries per game."""
    return catalogue(spark, src).language_info


def content_info_table(spark: SparkSession, src: str) -> DataFrame:
    """Age ratings per game."""
    return catalogue(spark, src).content_info


def build_game_tables(spark: SparkSession, src: str, out_dir: str | None = None) -> DataFrame:
    """Whole table-building job, replacing earlier tables in ``out_dir``; returns the row count of each table."""
    built = jobs.build_game_tables(catalogue(spark, src).collection, out_dir or new_run_dir(spark, "game-tables"))
    return tables.table_row_counts(built)


def refresh_game_tables(spark: SparkSession, src: str, out_dir: str | None = None, built: str = "2025-02-01T00:00:00Z") -> DataFrame:
    """Build the game tables from the responses landed before ``built``, refresh them with the others; returns what changed."""
    folder = out_dir or new_run_dir(spark, "refreshed-tables")
    responses, first = read_landed(spark, src, "detail_responses"), F.col("landed_at") < F.to_timestamp(F.lit(built))
    refresh.refresh_game_tables(responses.where(first), folder)
    refresh.refresh_game_tables(responses.where(~first), folder)
    return refresh.changed_games(spark, folder)


def normalised_table_counts(spark: SparkSession, src: str) -> DataFrame:
    """Row count of each normalised table."""
    return tables.table_row_counts(catalogue(spark, src).normalised())


def table_coverage_report(spark: SparkSession, src: str) -> DataFrame:
    """Games covered and lost by the game-type and language tables."""
    cat = catalogue(spark, src)
    return tables.coverage_report({"gametype_info": cat.gametype_info, "language_info": cat.language_info}, cat.overall_info)


def _first_game_id(cat: Catalogue) -> DataFrame:
    return cat.overall_info.agg(F.min("steam_appid").alias("steam_appid")).where(F.col("steam_appid").isNotNull())


def game_lookup_by_id(spark: SparkSession, src: str, steam_appid: int | None = None) -> DataFrame:
    """Rows of one game in every normalised table (default: the smallest game id)."""
    cat = catalogue(spark, src)
    ids = _first_game_id(cat) if steam_appid is None else spark.range(1).select(F.lit(steam_appid).cast("bigint").alias("steam_appid"))
    return tables.lookup_by_id(cat.normalised(), F.broadcast(ids))


def game_preview(spark: SparkSession, src: str, table: str = "overall_info", n: int = 10) -> DataFrame:
    """The first n rows of a normalised table by game id and positions."""
    cat = catalogue(spark, src)
    return tables.preview(cat.normalised()[table], n, tables.POSITION_COLUMNS[table])


# ---------------------------------------------------------------- statistics


def stats_worklist(spark: SparkSession, src: str) -> DataFrame:
    """Stored games whose statistics should be fetched."""
    return catalogue(spark, src).stats_worklist


def stats_ingest(spark: SparkSession, src: str) -> DataFrame:
    """One statistics row per worklist game with a qualifying response."""
    return catalogue(spark, src).stats


def stats_pending_ids(spark: SparkSession, src: str) -> DataFrame:
    """Worklist games still without statistics."""
    cat = catalogue(spark, src)
    return stats.stats_pending(cat.stats_worklist, cat.stats)


def stats_missing_ids(spark: SparkSession, src: str) -> DataFrame:
    """Worklist rows whose id has no statistics row."""
    cat = catalogue(spark, src)
    return stats.stats_missing(cat.stats_worklist, cat.stats)


def collect_game_stats(spark: SparkSession, src: str, state_dir: str | None = None) -> DataFrame:
    """Whole statistics job, resuming from the state that ``state_dir`` holds; returns its ledger."""
    cat = catalogue(spark, src)
    return jobs.collect_game_stats(spark, cat.stored, cat.landed("stats_responses"), state_dir or new_run_dir(spark, "collect-stats"))


def owners_estimate(spark: SparkSession, src: str, bound: str = "mid") -> DataFrame:
    """Owner-count range with its low, middle or high estimate."""
    return stats.owners_estimate(catalogue(spark, src).stats, bound)


def positive_ratio_by_game(spark: SparkSession, src: str) -> DataFrame:
    """Share of positive reviews per game."""
    return stats.positive_ratio(catalogue(spark, src).stats)


def stats_merge(spark: SparkSession, src: str) -> DataFrame:
    """Statistics attached to each deduplicated document."""
    cat = catalogue(spark, src)
    return stats.merge_stats(cat.deduped, cat.stats)


# ---------------------------------------------------------------- cleaning


def currency_conversion(spark: SparkSession, src: str, rounding: str = "exact") -> DataFrame:
    """Prices in US cents where a rate exists, rounded exactly or truncated."""
    return catalogue(spark, src).converted(rounding)


def currency_conversion_report(spark: SparkSession, src: str) -> DataFrame:
    """Conversion outcome counts per original currency."""
    cat = catalogue(spark, src)
    return pricing.conversion_outcomes(cat.pricing_info, cat.rates)


def overall_table_build(spark: SparkSession, src: str) -> DataFrame:
    """The wide per-game reporting table."""
    return catalogue(spark, src).overall


def tags_table_build(spark: SparkSession, src: str) -> DataFrame:
    """One row per game and tag."""
    return catalogue(spark, src).tags


def languages_table_build(spark: SparkSession, src: str) -> DataFrame:
    """Language entries split into one trimmed row per line."""
    return catalogue(spark, src).languages_split


def language_alias_remap(spark: SparkSession, src: str) -> DataFrame:
    """Language table with known aliases replaced by valid names."""
    return catalogue(spark, src).languages


def invalid_language_report(spark: SparkSession, src: str, repaired: bool = False) -> DataFrame:
    """Language rows whose name is not a valid language name."""
    cat = catalogue(spark, src)
    rows = cat.languages if repaired else cat.languages_split
    return languages.invalid_languages(rows, cat.language_names)


def suggest_language_aliases(spark: SparkSession, src: str) -> DataFrame:
    """The nearest valid language name for every unknown one."""
    names = invalid_language_report(spark, src).groupBy(F.col("supported_language").alias("name")).agg(F.count(F.lit(1)).alias("occurrences"))
    return aliases.nearest_names(names, catalogue(spark, src).language_names)


def language_support_table(spark: SparkSession, src: str, out_dir: str | None = None) -> DataFrame:
    """Every language a game supports, voice-over included, written with a report of unknown names."""
    cat = catalogue(spark, src)
    listed = documents.parsed_languages(cat.pruned, markers=True)
    support = languages.language_support(cat.games, listed, cat.landed("language_aliases"), cat.language_names)
    return jobs.write_language_support(support, out_dir or new_run_dir(spark, "language-support"))


def distinct_language_count(spark: SparkSession, src: str) -> DataFrame:
    """Distinct language names after repair."""
    return languages.distinct_count(catalogue(spark, src).languages, "supported_language", "distinct_languages")


def distinct_tag_count(spark: SparkSession, src: str) -> DataFrame:
    """Distinct tags."""
    return languages.distinct_count(catalogue(spark, src).tags, "tag", "distinct_tags")


def tags_null_counts(spark: SparkSession, src: str) -> DataFrame:
    """Nulls per column of the tag table."""
    return reports.null_counts(catalogue(spark, src).tags)


def clean_report_tables(spark: SparkSession, src: str, out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job, replacing earlier tables in ``out_dir``; returns the row count of each written table."""
    cat = catalogue(spark, src)
    return jobs.clean_report_tables(
        cat.overall, cat.tags, cat.languages_split, cat.pricing_info, cat.rates,
        cat.landed("language_aliases"), cat.language_names, out_dir or new_run_dir(spark, "report-tables"),
    )


# ---------------------------------------------------------------- reports


def tag_frequency(spark: SparkSession, src: str) -> DataFrame:
    """Games per tag."""
    return reports.tag_frequency(catalogue(spark, src).tags)


def top_tags(spark: SparkSession, src: str, k: int = 25) -> DataFrame:
    """Most frequent tags."""
    return reports.top_tags(reports.tag_frequency(catalogue(spark, src).tags), k)


def rarest_tags(spark: SparkSession, src: str, k: int = 25) -> DataFrame:
    """Least frequent tags."""
    return reports.rarest_tags(reports.tag_frequency(catalogue(spark, src).tags), k)


def title_word_counts(spark: SparkSession, src: str, base_stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Title words with case and punctuation kept, minus stop words."""
    return words.title_word_counts(catalogue(spark, src).overall, base_stopwords)


def top_title_words(spark: SparkSession, src: str, k: int = 25, base_stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Most frequent title words."""
    return words.top_words(words.title_word_counts(catalogue(spark, src).overall, base_stopwords), k)


def tag_cloud_weights(spark: SparkSession, src: str, stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Term weights of the tag word cloud."""
    return words.cloud_weights(catalogue(spark, src).tags, "tag", stopwords)


def title_cloud_weights(spark: SparkSession, src: str, stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Term weights of the title word cloud."""
    stop = list(stopwords) + words.TITLE_CLOUD_STOPWORDS
    return words.cloud_weights(catalogue(spark, src).overall, "name", stop)


def title_phrases(spark: SparkSession, src: str, stopwords: tuple[str, ...] = (), min_score: float = 30) -> DataFrame:
    """Two-word phrases of titles that occur together more often than chance."""
    stop = list(stopwords) + words.TITLE_CLOUD_STOPWORDS
    return words.phrases(catalogue(spark, src).overall_info, "name", stop, min_score)


def genre_market_report(spark: SparkSession, src: str) -> DataFrame:
    """Games, prices, ratings and revenue by genre and release year, with subtotals."""
    cat = catalogue(spark, src)
    return market.genre_market(cat.overall, cat.games)


def studio_portfolio_report(spark: SparkSession, src: str) -> DataFrame:
    """Catalogue, releases and share of revenue of every developer and publisher."""
    cat = catalogue(spark, src)
    return market.studio_portfolios(cat.overall, cat.games)


def tag_year_trend(spark: SparkSession, src: str) -> DataFrame:
    """Every tag's share of each year's releases and its change from the year before."""
    cat = catalogue(spark, src)
    return market.tag_year_shares(cat.overall, cat.tags)


def tag_bundles(spark: SparkSession, src: str) -> DataFrame:
    """Frequent combinations of player tags, with how much more often than chance they occur."""
    return bundles.tag_bundles(catalogue(spark, src).tags)


def game_text_search(spark: SparkSession, src: str, k: int = 10) -> DataFrame:
    """The games whose descriptions best match the words of each tag."""
    cat = catalogue(spark, src)
    texts = cat.overall_info.select("steam_appid", F.when(F.col("about_the_game") != tables.NA, F.col("about_the_game")).otherwise("").alias("text"))
    return text_search.search_texts(texts, cat.tags, "steam_appid", "text", "tag", k)


def similar_games(spark: SparkSession, src: str, k: int = 10) -> DataFrame:
    """For every game, the games whose player tags are most alike."""
    return similar.similar_games(catalogue(spark, src).tags, k)


def top_revenue_games(spark: SparkSession, src: str, k: int = 50) -> DataFrame:
    """Highest estimated revenue in millions of dollars."""
    return reports.top_revenue(catalogue(spark, src).overall, k)


def most_expensive_games(spark: SparkSession, src: str, k: int = 10) -> DataFrame:
    """Highest prices in dollars."""
    return reports.most_expensive(catalogue(spark, src).overall, k)


def paid_game_prices(spark: SparkSession, src: str, max_price: float = 200) -> DataFrame:
    """Prices of paid games up to a cap."""
    return reports.paid_games(catalogue(spark, src).overall, max_price)


def rated_games(spark: SparkSession, src: str) -> DataFrame:
    """Games with a negative review and a known ratio, in percent."""
    return reports.rated_games(catalogue(spark, src).overall)


def price_histogram_200(spark: SparkSession, src: str) -> DataFrame:
    """Paid-game prices up to $200 in 200 bins."""
    return distribution.equal_width_histogram(reports.paid_games(catalogue(spark, src).overall, 200), "price_usd", 200)


def price_histogram_50(spark: SparkSession, src: str) -> DataFrame:
    """Paid-game prices up to $50 in 50 bins."""
    return distribution.equal_width_histogram(reports.paid_games(catalogue(spark, src).overall, 50), "price_usd", 50)


def price_summary(spark: SparkSession, src: str) -> DataFrame:
    """Mean and median price of non-free games."""
    summary = distribution.mean_median(reports.non_free_prices(catalogue(spark, src).overall), "price_usd")
    return summary.select(F.col("n").cast("bigint"), F.col("mean").alias("mean_price"), F.col("median").alias("median_price"))


def rating_histogram(spark: SparkSession, src: str) -> DataFrame:
    """Positive-review percentage in 100 bins."""
    return distribution.equal_width_histogram(reports.rated_games(catalogue(spark, src).overall), "positive_pct", 100)


def rating_summary(spark: SparkSession, src: str) -> DataFrame:
    """Mean and median positive-review percentage, rounded to two decimals."""
    summary = distribution.mean_median(reports.rated_games(catalogue(spark, src).overall), "positive_pct")
    return summary.select(F.round("mean", 2).alias("mean_pct"), F.round("median", 2).alias("median_pct"))


def rating_describe(spark: SparkSession, src: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the positive-review percentage."""
    return distribution.describe(reports.rated_games(catalogue(spark, src).overall), "positive_pct")


def highest_rated_games(spark: SparkSession, src: str, k: int = 25, min_positive: int = 3000) -> DataFrame:
    """Best-rated games with many positive reviews."""
    return reports.highest_rated(catalogue(spark, src).overall, k, min_positive)


def most_loved_games(spark: SparkSession, src: str, k: int = 25) -> DataFrame:
    """Most positive reviews among games with a negative review."""
    return reports.most_loved(catalogue(spark, src).overall, k)


# ---------------------------------------------------------------- language trends


def released_game_languages(spark: SparkSession, src: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Language rows of games released 2010-2024."""
    cat = catalogue(spark, src)
    return trends.released_game_languages(cat.overall, cat.languages, exclude)


def language_year_counts(spark: SparkSession, src: str) -> DataFrame:
    """Language rows per release year and language."""
    return catalogue(spark, src).language_year_counts


def _uncommon_counts(spark: SparkSession, src: str) -> DataFrame:
    return trends.drop_languages(catalogue(spark, src).language_year_counts, trends.COMMON_LANGUAGES)


def top_uncommon_languages(spark: SparkSession, src: str, k: int = 15, by: str = "years") -> DataFrame:
    """Uncommon languages ranked by years present (or total rows)."""
    return trends.top_languages(_uncommon_counts(spark, src), k, by)


def uncommon_language_trend(spark: SparkSession, src: str, k: int = 15, by: str = "years") -> DataFrame:
    """Yearly counts of the top uncommon languages."""
    counts = _uncommon_counts(spark, src)
    return trends.keep_top_languages(counts, trends.top_languages(counts, k, by))


def language_year_pivot(spark: SparkSession, src: str) -> DataFrame:
    """Year by language matrix of all yearly counts, columns in the order of the languages' names."""
    counts = catalogue(spark, src).language_year_counts
    return trends.language_year_pivot(counts, trends.language_columns(counts))


def trend_endpoints(spark: SparkSession, src: str, k: int = 15, by: str = "years") -> DataFrame:
    """Latest-year count of each top uncommon language."""
    counts = _uncommon_counts(spark, src)
    top = trends.top_languages(counts, k, by)
    return trends.trend_endpoints(trends.keep_top_languages(counts, top), top)


def catalogue_reports(spark: SparkSession, src: str) -> DataFrame:
    """Whole reporting job in a fresh folder; returns (report_name, row_count) per written report.

    Some reports take a small eager step while being planned (histogram
    bounds, median numbering, pivot columns), so the reports are planned
    concurrently, then written concurrently.
    """
    reports_in_order = (
        top_tags,
        rarest_tags,
        top_title_words,
        tag_cloud_weights,
        title_cloud_weights,
        top_revenue_games,
        most_expensive_games,
        price_histogram_200,
        price_histogram_50,
        price_summary,
        rating_histogram,
        rating_summary,
        rating_describe,
        highest_rated_games,
        most_loved_games,
        language_year_counts,
        top_uncommon_languages,
        uncommon_language_trend,
        language_year_pivot,
        trend_endpoints,
    )
    named = run_concurrently({fn.__name__: partial(fn, spark, src) for fn in reports_in_order})
    return jobs.write_reports(named, new_run_dir(spark, "reports"))
