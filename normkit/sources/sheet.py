"""Sales sheets: one tab-separated text line per row, header at line 0 of every file.

The layout is ``file_id, line_no, loaded_at, line``. A data line is one customer: five
descriptive fields, then six parallel ``;`` lists, one item per purchase. Lines are split once
and classified in the same projection, so scanning, quarantining and exploding never re-read or
re-split the text, and no step needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normkit.functions.numeric import PRICE_TYPE
from normkit.functions.text import first_and_rest, split_items

# The eleven header fields of a sales sheet, in file order.
SHEET_FIELDS = [
    "Name",
    "Address",
    "City",
    "Country",
    "Region",
    "ProductName",
    "ProductCategory",
    "ProductCategoryDescription",
    "ProductUnitPrice",
    "QuantityOrdered",
    "OrderDate",
]
LIST_FIELDS = SHEET_FIELDS[5:]
ITEMS = {f: f"{f}_items" for f in LIST_FIELDS}

PRICE_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"
QUANTITY_PATTERN = r"^\d+$"
DATE_PATTERN = r"^\d{8}$"

BAD_LINE_REASONS = ["too_many_fields", "missing_field", "short_list", "bad_quantity", "bad_date", "bad_price"]


def _fields(lines: DataFrame) -> DataFrame:
    """Data lines (line_no above 0) with their tab fields; an empty or missing field is null."""
    parts = F.split(F.col("line"), "\t", -1)
    cols = [F.nullif(F.get(F.col("_parts"), i), F.lit("")).alias(name) for i, name in enumerate(SHEET_FIELDS)]
    return (
        lines.filter(F.col("line_no") > 0)
        .select("file_id", "line_no", "line", parts.alias("_parts"))
        .select("file_id", "line_no", "line", F.size("_parts").alias("n_fields"), *cols)
    )


def _is_real_date(item: Column) -> Column:
    return item.rlike(DATE_PATTERN) & (item.substr(1, 4) != "0000") & F.try_to_date(item, "yyyyMMdd").isNotNull()


def classify_sheet_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields, ``;`` item arrays and ``reason`` (null for good lines).

    Reasons, first that holds: ``too_many_fields`` (more than 11 fields), ``missing_field``,
    ``short_list`` (fewer descriptions than categories, or fewer prices or categories than
    product names), ``bad_quantity`` (an item that is not digits, or too large for a bigint), ``bad_date`` (an item that is
    not a real ``yyyyMMdd`` date) and ``bad_price`` (an item that is not a decimal number, or has
    more than eighteen integer digits).
    """
    df = _fields(lines)
    df = df.select("*", *[split_items(F.col(f), ";").alias(ITEMS[f]) for f in LIST_FIELDS])
    size = {f: F.size(F.col(ITEMS[f])) for f in LIST_FIELDS}
    any_null = F.lit(False)
    for f in SHEET_FIELDS:
        any_null = any_null | F.col(f).isNull()
    reason = (
        F.when(F.col("n_fields") > len(SHEET_FIELDS), F.lit("too_many_fields"))
        .when(any_null, F.lit("missing_field"))
        .when(
            (size["ProductCategoryDescription"] < size["ProductCategory"])
            | (size["ProductUnitPrice"] < size["ProductName"])
            | (size["ProductCategory"] < size["ProductName"]),
            F.lit("short_list"),
        )
        .when(F.exists(ITEMS["QuantityOrdered"], lambda x: ~x.rlike(QUANTITY_PATTERN) | x.try_cast("bigint").isNull()), F.lit("bad_quantity"))
        .when(F.exists(ITEMS["OrderDate"], lambda x: ~_is_real_date(x)), F.lit("bad_date"))
        .when(F.exists(ITEMS["ProductUnitPrice"], lambda x: ~x.rlike(PRICE_PATTERN) | x.try_cast(PRICE_TYPE).isNull()), F.lit("bad_price"))
    )
    return df.withColumn("reason", reason)


def scan_sheet(lines: DataFrame) -> DataFrame:
    """Wide text records, one per data line with at most 11 fields; missing fields are null."""
    return _fields(lines).filter(F.col("n_fields") <= len(SHEET_FIELDS)).select("file_id", "line_no", *SHEET_FIELDS)


def sheet_bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantined data lines with the first reason each fails: ``file_id, line_no, reason, line``."""
    return classify_sheet_lines(lines).filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")


def good_sheet_lines(lines: DataFrame) -> DataFrame:
    """Lines that feed the tables, with item arrays and the customer name split.

    ``FullName`` is the name's first white-space run, one space, and the following runs joined by
    single spaces; facts and the Customer table both key on it.
    """
    good = classify_sheet_lines(lines).filter(F.col("reason").isNull())
    first, rest = first_and_rest(F.col("Name"))
    return good.select(
        "file_id",
        "line_no",
        *SHEET_FIELDS,
        *[ITEMS[f] for f in LIST_FIELDS],
        first.alias("FirstName"),
        rest.alias("LastName"),
    ).withColumn("FullName", F.concat_ws(" ", "FirstName", "LastName"))


def scan_ordered_lines(lines: DataFrame) -> DataFrame:
    """Name, product list, quantity list and date list by position, numbered in file order.

    Lines with more than 11 fields are left out; fields are verbatim and a missing one is null.
    ``seq`` is the 1-based position in ``(file_id, line_no)`` order, without gaps.
    """
    from normkit.operators.dense_ids import dense_ids

    parts = F.split(F.col("line"), "\t", -1)
    picked = (
        lines.filter(F.col("line_no") > 0)
        .select("file_id", "line_no", parts.alias("_parts"))
        .filter(F.size("_parts") <= len(SHEET_FIELDS))
        .select(
            "file_id",
            "line_no",
            F.get("_parts", 0).alias("Name"),
            F.get("_parts", 5).alias("ProductName"),
            F.get("_parts", 9).alias("QuantityOrdered"),
            F.get("_parts", 10).alias("OrderDate"),
        )
    )
    numbered = dense_ids(picked, ["file_id", "line_no"], "seq")
    return numbered.select("file_id", "line_no", "seq", "Name", "ProductName", "QuantityOrdered", "OrderDate")


def explode_order_items(lines: DataFrame) -> DataFrame:
    """One row per good line and position of its ProductName list.

    Each list column holds its item at that position, or null where the list is shorter;
    ``in_fact`` marks positions within the shortest of the name, quantity and date lists.
    """
    from normkit.operators.normalize import explode_parallel

    good = classify_sheet_lines(lines).filter(F.col("reason").isNull())
    shortest = F.least(
        F.size(ITEMS["ProductName"]), F.size(ITEMS["QuantityOrdered"]), F.size(ITEMS["OrderDate"])
    )
    exploded = explode_parallel(
        good, {f: F.col(ITEMS[f]) for f in LIST_FIELDS}, "first", keep=["file_id", "line_no", shortest.alias("_m")]
    )
    return exploded.select(
        "file_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("pos"),
        *LIST_FIELDS,
        (F.col("pos") < F.col("_m")).alias("in_fact"),
    )


def split_customer_names(lines: DataFrame) -> DataFrame:
    """Each distinct Name of the good lines with FirstName, LastName and FullName."""
    good = classify_sheet_lines(lines).filter(F.col("reason").isNull()).select("Name").distinct()
    first, rest = first_and_rest(F.col("Name"))
    return good.select(
        "Name", first.alias("FirstName"), rest.alias("LastName"), F.concat_ws(" ", first, rest).alias("FullName")
    )
