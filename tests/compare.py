"""Helpers to compare Spark results with plain Python or DuckDB results as multisets."""

import datetime as dt
import math
from collections import Counter


def norm(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # the last digits of a sum depend on its order
        return round(float(f"{value:.12g}"), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    return value


def spark_rows(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def plain_rows(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_rows(sql, folder, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())
