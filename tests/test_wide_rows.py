"""Documents and responses are chosen by their ids, without sorting or shuffling all texts (all rows are made up)."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from ludex.operators import details, documents, ordering
from ludex.sources.files import replace_table

ROWS = "steam_appid bigint, ingest_seq bigint, name string"


def shuffled_texts(df, column):
    """Whether an exchange lies above the only scan of a plan's last branch, which holds the rows that stand alone."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    branch = plan[plan.rindex("LeftAnti"):]
    return column in branch.split("BroadcastExchange")[0] and "Exchange hashpartitioning" in branch.split("BroadcastExchange")[0]


@pytest.fixture
def stored(spark, tmp_path):
    rows = [(1, 3, "c"), (2, 1, "b"), (1, 0, "a"), (3, 2, "d"), (3, 2, "d"), (None, 4, "e")]
    return replace_table(spark.createDataFrame(rows, ROWS), str(tmp_path / "stored"))


def test_documents_that_stand_alone_are_not_shuffled(stored):
    first = documents.first_document_per_game(stored)
    assert sorted(map(tuple, first.collect())) == [(1, 0, "a"), (2, 1, "b"), (3, 2, "d")]
    assert "LeftAnti" in first._jdf.queryExecution().executedPlan().toString() and not shuffled_texts(first, "name")


@pytest.mark.parametrize("most", [0, 10])
def test_first_rows_are_the_same_however_many_ids_repeat(stored, most):
    want = ordering.first_per_key(stored, ["steam_appid"], ["ingest_seq"])
    assert spark_rows(ordering.first_of_repeated(stored, "steam_appid", ["ingest_seq"], most)) == spark_rows(want)


@pytest.mark.parametrize("most", [0, 10])
def test_rows_with_a_listed_id(spark, stored, most):
    ids = spark.createDataFrame([(1,), (3,), (3,), (9,), (None,)], "steam_appid bigint")
    want = stored.join(ids, "steam_appid", "left_semi")
    assert spark_rows(ordering.with_id_in(stored, ids, "steam_appid", most)) == spark_rows(want)


def test_games_of_pending_requests_are_not_shuffled(spark):
    classified = spark.range(5).selectExpr("id as appid", "'Success' as status", "id as doc_appid", "now() as landed_at", "'{}' as game_json")
    games = details.new_games(classified, spark.range(1, 9).withColumnRenamed("id", "appid").hint("merge"))
    assert sorted(r["appid"] for r in games.collect()) == [1, 2, 3, 4] and not shuffled_texts(games, "game_json")


def test_stored_tables_are_compressed_well(stored, tmp_path):
    files = glob.glob(os.path.join(tmp_path, "stored", "*.parquet"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_row_groups} == {"ZSTD"}
