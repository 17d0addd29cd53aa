"""Plan checks and partitioning properties of the heavy steps (all rows are made up)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ludex.operators import details, documents, stats
from ludex.plans import queries as q
from ludex.plans.catalogue import catalogue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def hot_key_responses(spark, rows_total=3000):
    """Detail responses where one application id holds a third of all rows (made up for the test)."""
    base = dt.datetime(2025, 1, 1)
    data = []
    for i in range(rows_total):
        appid = 7 if i % 3 == 0 else 1000 + i
        status = 429 if (appid == 7 and i < 2000) else 200
        attempt = 1 if appid != 7 else 1 + (i // 3) % 3
        body = json.dumps({str(appid): {"success": True, "data": {"type": "game", "name": f"g{i}", "steam_appid": appid}}})
        data.append((i, appid, attempt, status, base, base + dt.timedelta(seconds=i), body))
    schema = "response_id bigint, appid bigint, attempt int, http_status int, requested_at timestamp, landed_at timestamp, body string"
    return spark.createDataFrame(data, schema)


def test_first_row_per_key_is_reduced_before_the_shuffle(spark):
    plan = plan_text(details.resolve_attempts(hot_key_responses(spark)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Final") < plan.index("Exchange") < plan.rindex("Partial")


def test_hot_key_does_not_change_results(spark):
    responses = hot_key_responses(spark)
    one = spark_rows(details.classify_responses(details.resolve_attempts(responses.coalesce(1))))
    many = spark_rows(details.classify_responses(details.resolve_attempts(responses.repartition(13, "response_id"))))
    assert one == many
    chosen = details.resolve_attempts(responses).where("appid = 7").collect()
    # attempts 1 and 2 are 429s; the 429 at attempt 3 (response 6) decides the hot id
    assert [(r["response_id"], r["attempt"], r["http_status"]) for r in chosen] == [(6, 3, 429)]


def test_dense_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000, 1, 5).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    one = spark_rows(documents.number_arrivals(df.coalesce(1), ["a", "b"], "seq"))
    many = spark_rows(documents.number_arrivals(df.repartition(11), ["a", "b"], "seq"))
    assert one == many


@pytest.mark.parametrize("name", [
    "detail_ledger_build", "stats_ingest", "overall_table_build", "language_alias_remap", "top_revenue_games",
    "tag_cloud_weights", "rating_describe", "released_game_languages", "gametype_info_table",
])
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_heavy_steps_have_no_single_partition_exchange(spark, sf001):
    cat = catalogue(spark, sf001)
    heavy = [
        details.resolve_attempts(cat.landed("detail_responses")),
        stats.stats_rows(cat.landed("stats_responses"), cat.stats_worklist),
        documents.first_document_per_game(cat.collection),
    ]
    for df in heavy:
        assert "SinglePartition" not in plan_text(df)


def hot_worklist(spark, rows_total=3000):
    """A statistics worklist where one game id holds a third of all rows (made up for the test)."""
    data = [(7 if i % 3 == 0 else 1000 + i, f"g{i}") for i in range(rows_total)]
    return spark.createDataFrame(data, "steam_appid bigint, name string")


def test_hot_worklist_id_is_reduced_before_the_shuffle(spark):
    worklist = hot_worklist(spark).repartition(7)
    done = spark.createDataFrame([(1001,)], "steam_appid bigint")
    pending = stats.stats_pending(worklist, done)
    plan = plan_text(pending)
    assert "partial_min(" in plan and plan.index("Exchange") < plan.index("partial_min(")
    names = {r["steam_appid"]: r["name"] for r in pending.collect()}
    assert names[7] == "g0" and 1001 not in names and len(names) == 2000

    body = json.dumps({"positive": 1, "negative": 0, "owners": "0 .. 20,000", "tags": {}})
    responses = spark.createDataFrame(
        [(i, 7, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i), 200, body) for i in range(3)],
        "response_id bigint, steam_appid bigint, fetched_at timestamp, http_status int, body string",
    )
    got = stats.stats_rows(responses, worklist).collect()
    assert [(r["steam_appid"], r["positive"], r["owners"]) for r in got] == [(7, 1, "0 .. 20,000")]


def test_a_layer_asked_for_by_many_threads_is_built_once():
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    from ludex.plans.catalogue import layer

    class Layers:
        def __init__(self):
            self._layer_lock = threading.RLock()
            self.builds = 0

        @layer
        def base(self):
            self.builds += 1
            time.sleep(0.05)
            return object()

        @layer
        def derived(self):
            return (self.base, object())

    layers = Layers()
    with ThreadPoolExecutor(max_workers=8) as pool:
        got = list(pool.map(lambda _: layers.derived, range(16)))
    assert layers.builds == 1
    assert all(g is got[0] for g in got)


@pytest.mark.parametrize("name", ["top_uncommon_languages", "uncommon_language_trend", "language_year_counts"])
def test_trend_reports_read_the_shared_yearly_counts(spark, sf001, name):
    read = getattr(q, name)(spark, sf001).inputFiles()
    assert read and all("/language_year_counts/" in path for path in read)
