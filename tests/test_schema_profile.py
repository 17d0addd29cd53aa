"""The profile of document fields against a recursive walk in plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

import brute_force as bf
from compare import plain_rows, spark_rows
from ludex.operators.schema_profile import schema_profile
from ludex.plans import queries as q

KINDS = {"dict": "object", "list": "list", "str": "text", "int": "number", "float": "number", "bool": "boolean", "NoneType": "null"}


def walk(value, path):
    inside = value.items() if isinstance(value, dict) else []
    for key, child in inside:
        at = f"{path}.{key}" if path is not None else key
        yield at, KINDS[type(child).__name__]
        yield from walk(child, at)
    for child in value if isinstance(value, list) else []:
        yield f"{path}[]", KINDS[type(child).__name__]
        yield from walk(child, f"{path}[]")


@pytest.mark.parametrize("folder_fixture", ["odd", "sf001"])
def test_landed_documents(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    documents = {}
    for r in bf.load(folder, "detail_responses").itertuples():
        _, data = bf.classify(r.appid, bf._none(r.http_status), r.body)
        if data is not None:
            documents[r.response_id] = (data, bf._ts(r.requested_at).date())
    days = defaultdict(list)
    for data, day in documents.values():
        for found in set(walk(data, None)):
            days[found].append(day)
    want = [(*found, len(d), len(d) / len(documents), min(d)) for found, d in days.items()]
    assert want and spark_rows(q.document_schema_profile(spark, folder)) == plain_rows(want)


def test_nested_and_empty_values(spark):
    at = dt.datetime(2025, 1, 5, 12)
    rows = [('{"a": [[1, "x"], []], "b.c": null, "": {}}', at), ('{"a": [{"k": 1}, {"k": 2.5}, {"k": true}]}', at + dt.timedelta(days=1)), ("{}", at), ('{"a":' * 900 + "1" + "}" * 900, at)]
    got = schema_profile(spark.createDataFrame(rows, "game_json string, requested_at timestamp").repartition(3))
    short = {(r.path, r.type): (r.documents, r.share, str(r.first_day)) for r in got.collect() if len(r.path) < 9 and not r.path.startswith("a.")}
    early, late = (1, 0.25, "2025-01-05"), (1, 0.25, "2025-01-06")
    assert short == {
        ("a", "list"): (2, 0.5, "2025-01-05"), ("a", "object"): early, ("a[]", "list"): early, ("a[][]", "number"): early, ("a[][]", "text"): early,
        ("b.c", "null"): early, ("", "object"): early, ("a[]", "object"): late, ("a[].k", "number"): late, ("a[].k", "boolean"): late,
    }
    assert schema_profile(spark.createDataFrame([], "game_json string, requested_at timestamp")).collect() == []
