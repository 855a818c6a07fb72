"""Sales sheets to a snowflake of six keyed tables.

| Table | Columns |
| --- | --- |
| Region | RegionID, Region |
| Country | CountryID, Country, RegionID |
| Customer | CustomerID, FirstName, LastName, Address, City, CountryID |
| ProductCategory | ProductCategoryID, ProductCategory, ProductCategoryDescription |
| Product | ProductID, ProductName, ProductUnitPrice, ProductCategoryID |
| OrderDetail | OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered |

Every dimension numbers its distinct natural tuples 1..n in code point order. A foreign key is
resolved by natural key with the highest id winning a clash (a country in two regions, namesake
customers, a category with two descriptions, a product name with two price texts), which keeps
fact rows from multiplying.

Plan shape: the good lines are scanned once for all five dimensions. Each line emits its
dimension tuples into one exploded column, a map-side partial aggregate removes duplicates before
the single shuffle, and one range-partitioned pass numbers all five dimensions at once. The fact
pass scans the lines a second time, resolves the customer per line (before exploding), explodes
the purchases and resolves products. Numbering the items in file order (``OrderID``) is a range
shuffle and checkpoint of the largest table, so it happens only when ``OrderDetail`` is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normkit.operators.dense_ids import dense_ids
from normkit.operators.normalize import explode_parallel, key_lookup
from normkit.sources.sheet import ITEMS, good_sheet_lines, sheet_bad_lines

TABLES = ["Region", "Country", "Customer", "ProductCategory", "Product", "OrderDetail"]
PRIMARY_KEYS = {
    "Region": "RegionID",
    "Country": "CountryID",
    "Customer": "CustomerID",
    "ProductCategory": "ProductCategoryID",
    "Product": "ProductID",
    "OrderDetail": "OrderID",
}
# (child table, column, parent table); the parent column is the parent's primary key.
FOREIGN_KEYS = [
    ("Country", "RegionID", "Region"),
    ("Customer", "CountryID", "Country"),
    ("Product", "ProductCategoryID", "ProductCategory"),
    ("OrderDetail", "CustomerID", "Customer"),
    ("OrderDetail", "ProductID", "Product"),
]
KEYS = ["k1", "k2", "k3", "k4", "k5"]
COLUMNS = {
    "Region": ["RegionID", "Region"],
    "Country": ["CountryID", "Country", "RegionID"],
    "Customer": ["CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"],
    "ProductCategory": ["ProductCategoryID", "ProductCategory", "ProductCategoryDescription"],
    "Product": ["ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"],
    "OrderDetail": ["OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered"],
}


class SalesModel:
    """The six tables and the quarantined lines.

    ``keys`` are the natural keys behind the dimensions' ids, ``dim, k1..k5, id``, which later additions need.
    ``items`` are the fact rows without ``OrderID``, with their ``ProductUnitPrice``. Numbering them costs a range shuffle and a
    checkpoint of the largest table, so ``OrderDetail`` is numbered on first use only; reports
    that aggregate facts read ``items`` and never pay for it.
    """

    def __init__(self, Region, Country, Customer, ProductCategory, Product, items, bad_lines=None, OrderDetail=None, keys=None):
        self.Region = Region
        self.Country = Country
        self.Customer = Customer
        self.ProductCategory = ProductCategory
        self.Product = Product
        self.items = items
        self.bad_lines = bad_lines
        self.keys = keys
        self._order_detail = OrderDetail

    @classmethod
    def stored(cls, tables: Mapping[str, DataFrame]) -> SalesModel:
        """A model on tables that were published before; ``OrderDetail`` meets its prices by ``ProductID``."""
        prices = tables["Product"].select("ProductID", "ProductUnitPrice")
        dimensions = {name: tables[name] for name in TABLES[:5]}
        return cls(**dimensions, items=tables["OrderDetail"].join(prices, "ProductID"), OrderDetail=tables["OrderDetail"])

    @property
    def OrderDetail(self) -> DataFrame:
        if self._order_detail is None:
            self._order_detail = number_facts(self.items)
        return self._order_detail

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def with_tables(self, tables: dict[str, DataFrame]) -> "SalesModel":
        t = {**self.tables(), **tables}
        return SalesModel(
            t["Region"], t["Country"], t["Customer"], t["ProductCategory"], t["Product"],
            items=t["OrderDetail"].join(t["Product"].select("ProductID", "ProductUnitPrice"), "ProductID"), bad_lines=self.bad_lines, OrderDetail=t["OrderDetail"],
        )


def _dimension_tuples(good: DataFrame, only: Sequence[str]) -> DataFrame:
    """Distinct ``(dim, k1..k5)`` natural tuples of the dimensions in ``only`` from one scan."""
    def row(dim, k1, k2=None, k3=None, k4=None, k5=None):
        vals = [k1, k2, k3, k4, k5]
        return F.struct(
            F.lit(dim).alias("dim"),
            *[(v if v is not None else F.lit(None).cast("string")).alias(f"k{i + 1}") for i, v in enumerate(vals)],
        )

    cat, desc = F.col(ITEMS["ProductCategory"]), F.col(ITEMS["ProductCategoryDescription"])
    name, price = F.col(ITEMS["ProductName"]), F.col(ITEMS["ProductUnitPrice"])
    tuples = {
        "Region": F.array(row("Region", F.col("Region"))),
        "Country": F.array(row("Country", F.col("Country"), F.col("Region"))),
        "Customer": F.array(
            row("Customer", F.col("FullName"), F.col("Address"), F.col("City"), F.col("Country"), F.col("FirstName"))
        ),
        "ProductCategory": F.transform(cat, lambda x, i: row("ProductCategory", x, F.get(desc, i))),
        "Product": F.transform(name, lambda x, i: row("Product", x, F.get(price, i), F.get(cat, i))),
    }
    return good.select(F.inline(F.concat(*[tuples[dim] for dim in only]))).distinct()


def build_dimensions(good: DataFrame, only: Sequence[str] = TABLES[:5]) -> dict[str, DataFrame]:
    """The dimension tables. ``only`` names those to collect; one that refers to another needs it too,
    and the tables left out stay empty."""
    keys = dimension_keys(_dimension_tuples(good, only))
    return dimension_tables(keys, keys)


def dimension_keys(tuples: DataFrame) -> DataFrame:
    """Natural tuples ``dim, k1..k5`` with an ``id`` each, 1..n in every dimension."""
    return dense_ids(tuples, KEYS, "id", group_col="dim").select("dim", *KEYS, "id")


def dimension_tables(keys: DataFrame, known: DataFrame) -> dict[str, DataFrame]:
    """The dimension rows that stand behind ``keys``; the rows they refer to are looked up in ``known``."""

    def kind(name: str, among: DataFrame = keys) -> DataFrame:
        return among.filter(F.col("dim") == name)

    region = kind("Region").select(F.col("id").alias("RegionID"), F.col("k1").alias("Region"))
    country = (
        kind("Country")
        .select(F.col("id").alias("CountryID"), F.col("k1").alias("Country"), F.col("k2").alias("Region"))
        .join(kind("Region", known).select(F.col("id").alias("RegionID"), F.col("k1").alias("Region")), "Region")
        .select("CountryID", "Country", "RegionID")
    )
    country_by_name = kind("Country", known).groupBy(F.col("k1").alias("Country")).agg(F.max("id").alias("CountryID"))
    customer = (
        kind("Customer")
        .select(
            F.col("id").alias("CustomerID"),
            F.col("k5").alias("FirstName"),
            F.expr("substring(k1, length(k5) + 2)").alias("LastName"),
            F.col("k2").alias("Address"),
            F.col("k3").alias("City"),
            F.col("k4").alias("Country"),
        )
        .join(country_by_name, "Country")
        .select(*COLUMNS["Customer"])
    )
    category = kind("ProductCategory").select(
        F.col("id").alias("ProductCategoryID"),
        F.col("k1").alias("ProductCategory"),
        F.col("k2").alias("ProductCategoryDescription"),
    )
    category_by_name = kind("ProductCategory", known).groupBy(F.col("k1").alias("ProductCategory")).agg(
        F.max("id").alias("ProductCategoryID")
    )
    product = (
        kind("Product")
        .select(
            F.col("id").alias("ProductID"),
            F.col("k1").alias("ProductName"),
            F.col("k2").cast("double").alias("ProductUnitPrice"),
            F.col("k3").alias("ProductCategory"),
        )
        .join(category_by_name, "ProductCategory")
        .select(*COLUMNS["Product"])
    )
    return {"Region": region, "Country": country, "Customer": customer, "ProductCategory": category, "Product": product}


def customer_lookup(customer: DataFrame) -> DataFrame:
    """``FullName -> CustomerID``: the highest id among customers with that full name."""
    full_name = F.concat_ws(" ", "FirstName", "LastName")
    return key_lookup(customer, full_name, "CustomerID", "FullName").drop("candidates")


def product_lookup(product: DataFrame) -> DataFrame:
    """``ProductName -> ProductID, ProductUnitPrice``: the highest id, so a name with two price texts
    takes the later one."""
    last = F.max(F.struct("ProductID", "ProductUnitPrice")).alias("last")
    return product.groupBy("ProductName").agg(last).select("ProductName", "last.*")


def build_facts(good: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Fact rows without ids: one per item up to the shortest of the name, quantity and date
    lists, with ``file_id, line_no, pos`` giving file order. The customer is resolved per line,
    before exploding, so a large account's lines meet the lookup once each, not once per item."""
    lines = good.select(
        "file_id", "line_no", "FullName", *[ITEMS[f] for f in ("ProductName", "QuantityOrdered", "OrderDate")]
    ).join(customer_lookup(customer), "FullName")
    lists = {
        "ProductName": F.col(ITEMS["ProductName"]),
        "_qty": F.col(ITEMS["QuantityOrdered"]),
        "_date": F.col(ITEMS["OrderDate"]),
    }
    items = explode_parallel(lines, lists, "shortest", keep=["file_id", "line_no", "CustomerID"]).select(
        "file_id",
        "line_no",
        "pos",
        "CustomerID",
        "ProductName",
        F.to_date("_date", "yyyyMMdd").alias("OrderDate"),
        F.col("_qty").cast("bigint").alias("QuantityOrdered"),
    )
    return items.join(product_lookup(product), "ProductName").select(
        "file_id", "line_no", "pos", "CustomerID", "ProductID", "ProductUnitPrice", "OrderDate", "QuantityOrdered"
    )


def number_facts(items: DataFrame) -> DataFrame:
    """OrderDetail: ``OrderID`` 1..n in ``(file_id, line_no, pos)`` order."""
    return dense_ids(items.drop("ProductUnitPrice"), ["file_id", "line_no", "pos"], "OrderID").select(*COLUMNS["OrderDetail"])


def build_model(lines: DataFrame, facts_of: str | None = None) -> SalesModel:
    """All six tables (lazy, anchored on checkpoints) and the quarantined lines.

    ``facts_of`` keeps only the facts of customers with that full name: other lines are left out before
    their purchases are exploded.
    """
    good = good_sheet_lines(lines)
    keys = dimension_keys(_dimension_tuples(good, TABLES[:5]))
    dims = dimension_tables(keys, keys)
    sold = good if facts_of is None else good.filter(F.col("FullName") == facts_of)
    items = build_facts(sold, dims["Customer"], dims["Product"])
    return SalesModel(**dims, items=items, bad_lines=sheet_bad_lines(lines), keys=keys)


def additions(lines: DataFrame, stored: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What new sheet lines add to a published model: rows of the six tables and of ``NaturalKey``.

    Natural tuples that the model holds keep their ids; new ones are numbered above them, and so are the
    order lines. Rows already there are only read: a new namesake or price text changes what later order
    lines refer to, not earlier ones.
    """
    good, known = good_sheet_lines(lines), stored["NaturalKey"]
    tuples, held = _dimension_tuples(good, TABLES[:5]).alias("new"), known.alias("held")
    same = [F.col(f"new.{name}").eqNullSafe(F.col(f"held.{name}")) for name in ["dim", *KEYS]]
    fresh = dimension_keys(tuples.join(held, reduce(lambda a, b: a & b, same), "left_anti"))
    last = known.groupBy("dim").agg(F.max("id").alias("last"))  # one row for each dimension
    fresh = fresh.join(last, "dim", "left").withColumn("id", F.col("id") + F.coalesce("last", F.lit(0))).drop("last")
    rows = dimension_tables(fresh, known.unionByName(fresh))
    customers, products = (stored[name].unionByName(rows[name]) for name in ("Customer", "Product"))
    before = stored["OrderDetail"].agg(F.max("OrderID")).first()[0] or 0
    orders = number_facts(build_facts(good, customers, products)).withColumn("OrderID", F.col("OrderID") + before)
    return {**rows, "OrderDetail": orders, "NaturalKey": fresh}


def dim_region(lines: DataFrame) -> DataFrame:
    return build_dimensions(good_sheet_lines(lines), ["Region"])["Region"]


def dim_country(lines: DataFrame) -> DataFrame:
    return build_dimensions(good_sheet_lines(lines), ["Region", "Country"])["Country"]


def dim_customer(lines: DataFrame) -> DataFrame:
    return build_dimensions(good_sheet_lines(lines), ["Region", "Country", "Customer"])["Customer"]


def dim_category(lines: DataFrame) -> DataFrame:
    return build_dimensions(good_sheet_lines(lines), ["ProductCategory"])["ProductCategory"]


def dim_product(lines: DataFrame) -> DataFrame:
    return build_dimensions(good_sheet_lines(lines), ["ProductCategory", "Product"])["Product"]
