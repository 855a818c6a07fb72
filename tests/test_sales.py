"""Sales sheets: bad-line reasons, key resolution rules, dense keys, reports and the stream,
on hand-made sheets (the names, places and prices are made up for the test)."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from normkit.operators.dense_ids import dense_ids
from normkit.plans import sales_model as sm
from normkit.plans import sales_reports as sr
from normkit.sources import sheet
from normkit.streaming.sales import SHEET_LINES_SCHEMA, read_region_totals, resolution_state, start_region_totals

HEADER = "\t".join(sheet.SHEET_FIELDS)
T = "\t"
LINES_A = [
    T.join(["Ann  Lee", "1 Road", "NA", "Land", "North", "Pen;Ink", "Office;Office", "Stuff;Stuff", "12.5;3", "2;1", "20200115;20200301"]),
    T.join([" Ann Lee ", "1 Road", "NA", "Land", "North", "Pen", "Office", "Things", "13", "1", "20200401"]),
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink", "Office", "Stuff", "3", "3.0", "20200101"]),
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink", "Office", "Stuff", "3", "2", "20200101", "extra"]),
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink", "Office", "Stuff", "3"]),
]
LINES_B = [
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink;Pen", "Office;Office", "Stuff;Stuff", "3", "2;1", "20200101;20200101"]),
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink", "Office", "Stuff", "3", "2", "20190230"]),
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink", "Office", "Stuff", "abc", "2", "20200101"]),
    T.join(["Bo", "2 Street", "Town", "Land", "South ", "Ink", "Office", "Stuff", "3", "2", "20200101"]),
    T.join(["Cy", "3 Lane", "Ville", "Land", "North", "Ink;Ink;Ink", "Office;Office;Office", "Stuff;Stuff;Stuff", "3;3;3", "1;1;1", "20200105;20200105;20200105"]),
]


def _file(name, lines, day):
    when = datetime.datetime(2020, 6, day)
    return [(name, 0, when, HEADER)] + [(name, i + 1, when, line) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(_file("a.tsv", LINES_A, 1) + _file("b.tsv", LINES_B, 2), SHEET_LINES_SCHEMA)


@pytest.fixture(scope="module")
def model(lines):
    return sm.build_model(lines)


def test_bad_line_reasons(lines):
    got = {(r["file_id"], r["line_no"]): r["reason"] for r in sheet.sheet_bad_lines(lines).collect()}
    assert got == {
        ("a.tsv", 3): "bad_quantity",
        ("a.tsv", 4): "too_many_fields",
        ("a.tsv", 5): "missing_field",
        ("b.tsv", 1): "short_list",
        ("b.tsv", 2): "bad_date",
        ("b.tsv", 3): "bad_price",
    }


def test_dimensions_follow_code_point_order(model):
    assert [tuple(r) for r in model.Region.orderBy("RegionID").collect()] == [(1, "North"), (2, "South ")]
    assert [tuple(r) for r in model.Country.orderBy("CountryID").collect()] == [(1, "Land", 1), (2, "Land", 2)]
    products = [(r["ProductID"], r["ProductName"], r["ProductUnitPrice"]) for r in model.Product.orderBy("ProductID").collect()]
    assert products == [(1, "Ink", 3.0), (2, "Pen", 12.5), (3, "Pen", 13.0)]
    categories = [tuple(r) for r in model.ProductCategory.orderBy("ProductCategoryID").collect()]
    assert categories == [(1, "Office", "Stuff"), (2, "Office", "Things")]
    customers = model.Customer.orderBy("CustomerID").collect()
    assert [(r["FirstName"], r["LastName"], r["City"], r["CountryID"]) for r in customers] == [
        ("Ann", "Lee", "NA", 2), ("Bo", "", "Town", 2), ("Cy", "", "Ville", 2)
    ]


def test_facts_take_the_highest_key_of_a_name(model):
    facts = model.OrderDetail.orderBy("OrderID").collect()
    assert [r["OrderID"] for r in facts] == list(range(1, 8))
    assert [r["ProductID"] for r in facts[:3]] == [3, 1, 3]
    assert {r["CustomerID"] for r in facts[:3]} == {1}


def test_region_totals_follow_the_resolved_country(model):
    # Every customer lives in 'Land', whose highest id belongs to region 'South '.
    got = [tuple(r) for r in sr.region_totals(model).collect()]
    assert got == [("South ", 2 * 13 + 3 + 13 + 2 * 3 + 3 * 3)]


def test_longest_gap_keeps_one_day_repeats(model):
    rows = [(r["FirstName"], r["OrderDate"], r["PreviousOrderDate"], r["MaxDaysWithoutOrder"]) for r in sr.longest_order_gap(model).collect()]
    d = datetime.date
    assert sorted(rows) == sorted(
        [("Ann", d(2020, 3, 1), d(2020, 1, 15), 46.0), ("Cy", d(2020, 1, 5), d(2020, 1, 5), 0.0), ("Cy", d(2020, 1, 5), d(2020, 1, 5), 0.0)]
    )


def test_constraints_hold_and_cascade_removes_descendants(model):
    assert sr.model_constraints(model.tables()).filter("violations > 0").count() == 0
    left = sr.delete_region(model, "South ")
    counts = {name: df.count() for name, df in left.items()}
    assert counts == {"Region": 1, "Country": 1, "Customer": 0, "ProductCategory": 2, "Product": 3, "OrderDetail": 0}


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_dense_ids_do_not_depend_on_partitioning(spark, partitions):
    rnd = random.Random(7)
    keys = [(rnd.choice(["a", "b", "é", "Z"]) * rnd.randint(1, 3), rnd.randint(0, 50)) for _ in range(400)]
    keys = sorted(set(keys))
    df = spark.createDataFrame(rnd.sample(keys, len(keys)), "k string, n int").repartition(5)
    got = {(r["k"], r["n"]): r["id"] for r in dense_ids(df, ["k", "n"], "id", num_partitions=partitions).collect()}
    assert got == {key: i + 1 for i, key in enumerate(keys)}


def test_stream_survives_a_restart(spark, lines, model, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for name in ("a.tsv", "b.tsv"):
        lines.filter(F.col("file_id") == name).coalesce(1).write.mode("append").parquet(landing)
        for q in start_region_totals(spark, landing, out, ckpt, max_files_per_trigger=1):
            q.awaitTermination(300)
    assert [tuple(r) for r in read_region_totals(spark, out).collect()] == [tuple(r) for r in sr.region_totals(model).collect()]
    quarantined = spark.read.parquet(f"{out}/_quarantine")
    assert quarantined.count() == 6
    # A batch holds the keys of its own lines only, not all that arrived before.
    second = resolution_state(lines.filter(F.col("file_id") == "b.tsv"))
    assert spark.read.parquet(f"{out}/keys/batch_id=1").count() == second.count()


@pytest.mark.parametrize("buckets", [1, 2, 7])
def test_top_k_with_ties_is_exact(spark, buckets):
    from normkit.operators.topk import top_k_with_ties

    rnd = random.Random(3)
    rows = [(g, i, float(rnd.randint(0, 6))) for g in ("a", "b") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = sorted(tuple(r) for r in top_k_with_ties(df, ["g"], "v", 5, "r", ["id"], buckets=buckets).collect())
    expected = []
    for g, i, v in rows:
        rank = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        if rank <= 5:
            expected.append((g, i, v, rank))
    assert got == sorted(expected)


def test_long_prices_and_quantities_count_exactly(spark):
    def sale(region, price, quantity):
        return T.join(["Di Fox", "4 Way", "Town", region, region, "Pen " + region, "Office", "Stuff", price, quantity, "20200101"])

    # Each region has its own customer name, so no key clashes.
    sheet_lines = [
        sale("East", "0.1234567", "1000000").replace("Di", "Ed"),
        sale("West", "1234567890123.5", "2").replace("Di", "Flo"),
        sale("Far", "1", "9223372036854775807"),
        sale("Bad", "1", "92233720368547758070"),
        sale("Worse", "1" + "0" * 18, "1"),
    ]
    lines = spark.createDataFrame(_file("long.tsv", sheet_lines, 1), SHEET_LINES_SCHEMA)
    model = sm.build_model(lines)
    assert {r["reason"] for r in model.bad_lines.collect()} == {"bad_quantity", "bad_price"}
    assert {r["ProductUnitPrice"] for r in model.Product.collect()} == {0.1234567, 1234567890123.5, 1.0}
    totals = {r["Region"]: r["Total"] for r in sr.region_totals(model).collect()}
    assert totals == {"East": 123456.7, "West": 2469135780247.0, "Far": 9223372036854775807.0}
