"""Helpers that compare Spark rows with the rows of an SQL statement run by DuckDB."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(actual_rows, expected_rows, ordered: bool = False):
    a, e = normalized(actual_rows), normalized(expected_rows)
    if ordered:
        assert a == e
    else:
        ca, ce = collections.Counter(a), collections.Counter(e)
        assert ca == ce, f"only actual: {list((ca - ce).items())[:3]}; only expected: {list((ce - ca).items())[:3]}"
