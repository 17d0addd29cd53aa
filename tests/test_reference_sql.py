"""Spark queries against their DuckDB reference SQL on the landed tables."""

import pytest

from compare import duckdb_rows, spark_rows
from ludex.plans import queries as q
from ludex.plans.sql import reference_sql
from ludex.sources.landed import LANDED_TABLES

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = spark_rows(getattr(q, name)(spark, folder))
    want = duckdb_rows(SQL[name], folder, LANDED_TABLES)
    assert got == want, (sorted(got - want)[:5], sorted(want - got)[:5])
