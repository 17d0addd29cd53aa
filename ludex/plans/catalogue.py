"""The catalogue pipeline for one folder of landed tables.

``Catalogue`` exposes every layer as a DataFrame.  Layers that many reports
share are materialised once in the session's shared work folder (written and
read back), which also cuts long lineages; everything else stays a lazy plan
so Catalyst can prune columns and push filters into the stored layers.

Layer order::

    app_envelopes -> app_list
    detail_responses -> resolved -> classified -> (pending ids) -> new_ledger, stored
    stored -> pruned -> cleaned -> collection (arrival numbers, chunks) -> deduped -> games
    games -> overall_info, pricing_info, gametype_info, language_info, content_info
    stored -> stats_worklist; stats_responses -> stats
    games + rates + stats -> overall; stats -> tags; language_info -> languages -> remapped
    overall + languages -> language_year_counts
"""

from __future__ import annotations

import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.config import new_run_dir
from ludex.operators import applist, details, documents, languages, price_history, pricing, reports, stats, tables, trends
from ludex.plans import jobs
from ludex.sources.files import replace_table
from ludex.sources.landed import folder_fingerprint, qualified_folder, read_landed

_CACHE: dict[tuple, "Catalogue"] = {}
_LOCK = threading.Lock()


class layer(cached_property):
    """A layer built once per catalogue; threads asking for it at the same time wait for one build."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance._layer_lock:
            return super().__get__(instance, owner)


class Catalogue:
    """Every layer of the catalogue for one landed folder."""

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.work_dir = work_dir or new_run_dir(spark, "catalogue")
        self._layer_lock = threading.RLock()

    # ------------------------------------------------------------ plumbing

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, self.path(name))

    # ------------------------------------------------------------ application list

    @layer
    def app_list(self) -> DataFrame:
        table, self.unparsed_pages = jobs.ingest_app_list(self.landed("app_envelopes"), self.path("app_list"))
        return table

    @layer
    def app_list_valid_entries(self) -> DataFrame:
        return applist.valid_entries(applist.app_list_entries(self.landed("app_envelopes")))

    # ------------------------------------------------------------ detail collection (one run)

    @layer
    def resolved(self) -> DataFrame:
        return details.resolve_attempts(self.landed("detail_responses"))

    @layer
    def classified(self) -> DataFrame:
        return self._store("classified", details.classify_responses(self.resolved))

    @layer
    def observed_prices(self) -> DataFrame:
        """What every response that returned a game says about its price; read by all price reports."""
        return self._store("observed_prices", price_history.observed_prices(self.landed("detail_responses")))

    @layer
    def prior_ledger(self) -> DataFrame:
        return self.landed("prior_ledger").select("appid", "name", "status")

    @layer
    def pending(self) -> DataFrame:
        return details.pending_ids(self.app_list, self.prior_ledger)

    @layer
    def new_ledger(self) -> DataFrame:
        return details.ledger_rows(self.classified, self.pending)

    @layer
    def stored(self) -> DataFrame:
        return self._store("stored_games", details.new_games(self.classified, self.pending))

    @layer
    def full_ledger(self) -> DataFrame:
        return self.prior_ledger.unionByName(self.new_ledger)

    # ------------------------------------------------------------ documents

    @layer
    def pruned(self) -> DataFrame:
        return documents.prune_documents(self.stored)

    @layer
    def cleaned(self) -> DataFrame:
        return jobs.clean_game_details(self.stored, self.path("cleaned_documents"), carry=["landed_at"])

    @layer
    def collection(self) -> DataFrame:
        return jobs.load_document_collection(self.cleaned, self.path("chunks"), self.path("collection"))

    @layer
    def deduped(self) -> DataFrame:
        return self._store("deduplicated", documents.first_document_per_game(self.collection))

    @layer
    def games(self) -> DataFrame:
        return tables.games_only(self.deduped)

    # ------------------------------------------------------------ normalised tables

    def normalised(self) -> dict[str, DataFrame]:
        return {
            "overall_info": self.overall_info,
            "pricing_info": self.pricing_info,
            "gametype_info": self.gametype_info,
            "language_info": self.language_info,
            "content_info": self.content_info,
        }

    @layer
    def overall_info(self) -> DataFrame:
        return tables.overall_info(self.games)

    @layer
    def pricing_info(self) -> DataFrame:
        return tables.pricing_info(self.games)

    @layer
    def gametype_info(self) -> DataFrame:
        return tables.gametype_info(self.games)

    @layer
    def language_info(self) -> DataFrame:
        return tables.language_info(self.games)

    @layer
    def content_info(self) -> DataFrame:
        return tables.content_info(self.games)

    # ------------------------------------------------------------ statistics

    @layer
    def stats_worklist(self) -> DataFrame:
        return stats.stats_worklist(self.stored)

    @layer
    def stats(self) -> DataFrame:
        return self._store("stats", stats.stats_rows(self.landed("stats_responses"), self.stats_worklist))

    @layer
    def stats_summary(self) -> DataFrame:
        return stats.stats_summary(self.stats, "mid")

    # ------------------------------------------------------------ cleaned report tables

    @layer
    def rates(self) -> DataFrame:
        return self.landed("currency_rates")

    def converted(self, rounding: str = "exact") -> DataFrame:
        prices = self.pricing_info.select("steam_appid", "currency", F.col("final_price").alias("price_final"))
        return pricing.convert_to_usd(prices, self.rates, rounding)

    @layer
    def overall(self) -> DataFrame:
        facts = tables.game_facts(self.games)
        return self._store("overall", pricing.build_overall(facts, self.rates, self.stats_summary))

    @layer
    def tags(self) -> DataFrame:
        return self._store("tags", reports.build_tags(self.stats))

    @layer
    def languages_split(self) -> DataFrame:
        return self._store("languages_split", languages.split_multiline_languages(self.language_info))

    @layer
    def languages(self) -> DataFrame:
        return self._store("languages", languages.remap_languages(self.languages_split, self.landed("language_aliases")))

    @layer
    def language_year_counts(self) -> DataFrame:
        """Language rows of released games per (year, language): small, and read by every trend report."""
        released = trends.released_game_languages(self.overall, self.languages)
        return self._store("language_year_counts", trends.language_year_counts(released))

    @layer
    def language_names(self) -> DataFrame:
        return self.landed("language_names")


def catalogue(spark: SparkSession, source_dir: str) -> Catalogue:
    """The shared catalogue of a landed folder for this session, rebuilt when the inputs change."""
    key = (spark.sparkContext.applicationId, qualified_folder(spark, source_dir), folder_fingerprint(spark, source_dir))
    with _LOCK:
        found = _CACHE.get(key)
        if found is None:
            found = Catalogue(spark, source_dir)
            _CACHE[key] = found
        return found
