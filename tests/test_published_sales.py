"""Published sales models: additions, and reports without the sheets. All sheet lines are made up."""

from __future__ import annotations

import datetime

import pytest

from normkit import jobs
from normkit.operators.publish import TableSet
from normkit.plans import sales_model as sm

HEADER = "\t".join(["h"] * 11)
SCHEMA = "file_id string, line_no bigint, loaded_at timestamp, line string"


def sheet(file_id: str, *lines: str):
    when = datetime.datetime(2024, 1, 1)
    return [(file_id, n, when, line) for n, line in enumerate([HEADER, *lines])]


def customer(name: str, country: str, region: str, *items: tuple[str, str, str, str, str]) -> str:
    products, categories, prices, amounts, dates = (";".join(column) for column in zip(*items, strict=True))
    return "\t".join([name, "Street 1", "City", country, region, products, categories, categories, prices, amounts, dates])


FIRST = sheet(
    "a", customer("Ann Lee", "Westland", "West", ("Pen", "Desk", "1.5", "2", "20240105"), ("Ink", "Desk", "3", "1", "20240209")),
    customer("Bo Ray", "Eastland", "East", ("Pen", "Desk", "1.5", "10", "20240106")), "too\tshort",
)
SECOND = sheet(
    "b", customer("Ann Lee", "Westland", "West", ("Pen", "Desk", "2.5", "1", "20240301")),  # a second price text
    customer("Ann Lee", "Aland", "West", ("Cup", "Kitchen", "4", "1", "20240302")),  # a namesake, first in order
    "also\tshort",
)


@pytest.fixture
def model(spark, tmp_path):
    folder = str(tmp_path / "model")
    jobs.publish_sheet_lines(spark, spark.createDataFrame(FIRST, SCHEMA), folder)
    return folder


def rows_of(spark, folder):
    return {name: set(map(tuple, df.collect())) for name, df in TableSet(spark, folder).tables().items()}


def test_additions_leave_published_rows_alone(spark, model):
    before, lines = rows_of(spark, model), spark.createDataFrame([*FIRST, *SECOND], SCHEMA)
    added = {row.table_name: (row.rows_before, row.rows_added) for row in jobs.add_sheet_lines(spark, lines, model).collect()}
    assert added == {
        "Region": (2, 0), "Country": (2, 1), "Customer": (2, 1), "ProductCategory": (1, 1), "Product": (2, 2), "OrderDetail": (3, 2),
    }
    after = rows_of(spark, model)
    assert all(before[name] <= after[name] for name in before)
    new = {name: after[name] - before[name] for name in after}
    assert new["Product"] == {(3, "Cup", 4.0, 2), (4, "Pen", 2.5, 1)}
    assert new["OrderDetail"] == {(4, 3, 4, datetime.date(2024, 3, 1), 1), (5, 3, 3, datetime.date(2024, 3, 2), 1)}
    assert {row[0] for row in after["sheet_bad_lines"]} == {"a", "b"}
    again = jobs.add_sheet_lines(spark, lines, model).collect()
    assert all(row.rows_added == 0 for row in again) and rows_of(spark, model) == after


def test_reports_read_the_published_tables(spark, model):
    found = {row.report: (row.row_count, row.Total) for row in jobs.report_stored_model(spark, model, customer_name="Ann Lee").collect()}
    assert len(found) == 11
    assert found["customer_order_lines"] == (2, 6.0) and found["region_totals"] == (2, 21.0)
    assert found["longest_order_gap"] == (1, None)
    nobody = {row.report: (row.row_count, row.Total) for row in jobs.report_stored_model(spark, model, customer_name="No One").collect()}
    assert nobody["customer_total"] == (0, 0.0)


def test_an_unfinished_publication_changes_nothing(spark, model):
    before = rows_of(spark, model)

    def stop(value):
        raise RuntimeError("stopped while writing")

    table = spark.range(3).toDF("OrderID")
    broken = table.rdd.map(stop).toDF(table.schema)
    with pytest.raises(Exception, match="stopped while writing"):
        TableSet(spark, model).publish({"Region": table, "OrderDetail": broken})
    assert rows_of(spark, model) == before
    assert set(sm.TABLES) < set(before)
