"""General normalization operators on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from normkit.operators.normalize import build_dimension, explode_parallel, key_lookup, require_resolved, resolve_keys


@pytest.fixture(scope="module")
def lists(spark):
    rows = [(1, "a;b;c", "1;2", "x"), (2, "d", "3;4", "y;z"), (3, "", "5", "w")]
    df = spark.createDataFrame(rows, "k int, names string, qty string, tag string")
    return df.select("k", *[F.split(c, ";", -1).alias(c) for c in ("names", "qty", "tag")])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_explode_first(lists):
    out = explode_parallel(lists, {"names": F.col("names"), "qty": F.col("qty"), "tag": F.col("tag")}, "first", keep=["k"])
    assert _rows(out) == [
        (1, 0, "a", "1", "x"), (1, 1, "b", "2", None), (1, 2, "c", None, None), (2, 0, "d", "3", "y"), (3, 0, "", "5", "w")
    ]


def test_explode_shortest(lists):
    out = explode_parallel(lists, {"names": F.col("names"), "qty": F.col("qty")}, "shortest", keep=["k"])
    assert _rows(out) == [(1, 0, "a", "1"), (1, 1, "b", "2"), (2, 0, "d", "3"), (3, 0, "", "5")]


def test_explode_broadcast(lists):
    out = explode_parallel(lists, {"names": F.col("names"), "tag": F.col("tag")}, "broadcast", keep=["k"])
    assert _rows(out) == [(1, 0, "a", "x"), (1, 1, "b", "x"), (1, 2, "c", "x"), (2, 0, "d", "y"), (3, 0, "", "w")]


def test_dimension_lookup_and_resolution(spark):
    facts = spark.createDataFrame([("pen", "2.5"), ("pen", "2.50"), ("ink", "3"), ("pen", "2.5")], "name string, price string")
    dim = build_dimension(facts, ["name", "price"], "id")
    assert _rows(dim) == [(1, "ink", "3"), (2, "pen", "2.5"), (3, "pen", "2.50")]
    lookup = key_lookup(dim, "name", "id", "name")
    assert _rows(lookup) == [("ink", 1, 1), ("pen", 3, 2)]
    orders = spark.createDataFrame([("pen",), ("ink",), ("cap",)], "name string")
    resolved, rejected = resolve_keys(orders, lookup, "name", "id")
    assert _rows(resolved.select("name", "id")) == [("ink", 1), ("pen", 3)]
    with pytest.raises(ValueError):
        require_resolved(rejected, "product")
