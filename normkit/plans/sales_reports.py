"""Sales reports over the six tables of :mod:`normkit.plans.sales_model`.

Money is exact: a line amount is ``QuantityOrdered * ProductUnitPrice`` as a decimal, sums stay
decimal, and totals are rounded half away from zero before they are returned as doubles.

Plans aggregate before they join: facts already carry their price, collapse to one
row per customer with a map-side partial aggregate, and only those customer totals meet the
Customer, Country and Region tables. A customer with a large share of the lines therefore costs
one partially aggregated row per task, not a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normkit.functions.numeric import line_amount, money, round_money
from normkit.operators.constraints import cascade_delete, check_constraints
from normkit.operators.normalize import key_lookup
from normkit.operators.normalize import explode_parallel
from normkit.operators.topk import top_k_with_ties
from normkit.plans.sales_model import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, SalesModel, build_dimensions, product_lookup
from normkit.sources.sheet import ITEMS, good_sheet_lines


def _full_name(customer: DataFrame) -> DataFrame:
    return customer.withColumn("Name", F.concat_ws(" ", "FirstName", "LastName"))


def _priced_lines(m: SalesModel) -> DataFrame:
    """Facts with their exact line amount."""
    return m.items.withColumn("amount", line_amount(F.col("QuantityOrdered"), F.col("ProductUnitPrice")))


def _customer_sums(m: SalesModel) -> DataFrame:
    return _priced_lines(m).groupBy("CustomerID").agg(F.sum("amount").alias("raw"))


def _customer_geography(m: SalesModel) -> DataFrame:
    """CustomerID with its Country and Region names."""
    return (
        m.Customer.select("CustomerID", "CountryID")
        .join(m.Country.select("CountryID", "Country", "RegionID"), "CountryID")
        .join(m.Region, "RegionID")
    )


def order_lines_flat(m: SalesModel) -> DataFrame:
    """Every order line rejoined to its customer, country, region, product and category.

    The dimensions are joined to each other first (customer with country and region, product
    with category), so the fact table meets exactly two dimension-sized tables.
    """
    geo = m.Country.select("CountryID", "Country", "RegionID").join(m.Region, "RegionID")
    cust = (
        _full_name(m.Customer)
        .select("CustomerID", "Name", "Address", "City", "CountryID")
        .join(geo, "CountryID")
        .select("CustomerID", "Name", "Address", "City", "Country", "Region")
    )
    prod = m.Product.join(m.ProductCategory, "ProductCategoryID")
    return (
        m.OrderDetail.join(cust, "CustomerID")
        .join(prod, "ProductID")
        .select(
            "OrderID", "Name", "Address", "City", "Country", "Region", "ProductName", "ProductUnitPrice",
            "ProductCategory", "ProductCategoryDescription", "QuantityOrdered", "OrderDate",
        )
    )


def customer_order_lines(m: SalesModel, customer_name: str) -> DataFrame:
    """Every order line of the customers whose ``FirstName + ' ' + LastName`` equals the name."""
    cust = _full_name(m.Customer).filter(F.col("Name") == F.lit(customer_name)).select("CustomerID", "Name")
    return (
        m.items.join(cust, "CustomerID")
        .join(m.Product.select("ProductID", "ProductName"), "ProductID")
        .select(
            "Name",
            "ProductName",
            "OrderDate",
            "ProductUnitPrice",
            "QuantityOrdered",
            money(line_amount(F.col("QuantityOrdered"), F.col("ProductUnitPrice")), 2).alias("Total"),
        )
    )


def customer_total(m: SalesModel, customer_name: str) -> DataFrame:
    """Total spend of the named customer(s); equal ``(Name, Total)`` rows merged."""
    cust = _full_name(m.Customer).filter(F.col("Name") == F.lit(customer_name)).select("CustomerID", "Name")
    facts = _priced_lines(m).join(cust.select("CustomerID"), "CustomerID", "left_semi")
    sums = facts.groupBy("CustomerID").agg(F.sum("amount").alias("raw"))
    return sums.join(cust, "CustomerID").select("Name", money(F.col("raw"), 2).alias("Total")).distinct()


def customer_totals(m: SalesModel) -> DataFrame:
    """Total spend of every customer with orders, largest first; namesakes with equal totals merged."""
    named = _customer_sums(m).join(_full_name(m.Customer).select("CustomerID", "Name"), "CustomerID")
    return named.select("Name", money(F.col("raw"), 2).alias("Total")).distinct().orderBy(F.desc("Total"))


def region_totals(m: SalesModel) -> DataFrame:
    """Total sales per region name, rounded to cents, largest first."""
    sums = _customer_sums(m).join(_customer_geography(m), "CustomerID")
    return (
        sums.groupBy("Region")
        .agg(F.sum("raw").alias("raw"))
        .select("Region", money(F.col("raw"), 2).alias("Total"))
        .orderBy(F.desc("Total"))
    )


def country_totals(m: SalesModel) -> DataFrame:
    """Total sales per country name (one name in two regions is one group), whole units, largest first."""
    sums = _customer_sums(m).join(_customer_geography(m), "CustomerID")
    return (
        sums.groupBy("Country")
        .agg(F.sum("raw").alias("raw"))
        .select("Country", money(F.col("raw"), 0).alias("CountryTotal"))
        .orderBy(F.desc("CountryTotal"))
    )


def country_rank_in_region(m: SalesModel) -> DataFrame:
    """Countries ranked inside their region by unrounded total; equal sums share a rank."""
    sums = _customer_sums(m).join(_customer_geography(m), "CustomerID")
    grouped = sums.groupBy("Region", "Country").agg(F.sum("raw").alias("raw"))
    rank = F.rank().over(Window.partitionBy("Region").orderBy(F.desc("raw")))
    return grouped.select(
        "Region",
        "Country",
        money(F.col("raw"), 0).alias("CountryTotal"),
        rank.cast("bigint").alias("CountryRegionalRank"),
    ).orderBy("Region")


def top_country_per_region(m: SalesModel) -> DataFrame:
    """The best-selling country of each region; ties all kept."""
    return country_rank_in_region(m).filter(F.col("CountryRegionalRank") == 1).orderBy("Region")


def quarterly_customer_sales(m: SalesModel) -> DataFrame:
    """Sales per customer per calendar quarter and year, whole units.

    The customer is the last sort key, so that a quarter can span several tasks.
    """
    lines = _priced_lines(m)
    grouped = lines.groupBy(
        F.year("OrderDate").cast("bigint").alias("Year"),
        F.concat(F.lit("Q"), F.quarter("OrderDate").cast("string")).alias("Quarter"),
        "CustomerID",
    ).agg(F.sum("amount").alias("raw"))
    return grouped.select("Quarter", "Year", "CustomerID", money(F.col("raw"), 0).alias("Total")).orderBy(
        "Year", "Quarter", "CustomerID"
    )


def top_customers_per_quarter(m: SalesModel, top: int = 5) -> DataFrame:
    """The ``top`` customers of each quarter ranked on rounded totals, ties kept.

    A quarter holds every customer active in it, so the ranking runs in two exact stages
    (:func:`normkit.operators.topk.top_k_with_ties`) rather than one task per quarter.
    """
    q = quarterly_customer_sales(m)
    ranked = top_k_with_ties(q, ["Year", "Quarter"], "Total", top, "CustomerRank", bucket_cols=["CustomerID"])
    return ranked.select("Quarter", "Year", "CustomerID", "Total", "CustomerRank").orderBy("Year", "Quarter")


def monthly_sales_rank(m: SalesModel) -> DataFrame:
    """Calendar months (all years pooled) ranked by the sum of per-line amounts rounded to units."""
    lines = _priced_lines(m)
    grouped = lines.groupBy(F.date_format("OrderDate", "MMMM").alias("Month")).agg(
        F.sum(round_money(F.col("amount"), 0)).alias("raw")
    )
    # At most twelve rows reach this window.
    rank = F.rank().over(Window.orderBy(F.desc("raw")))
    return grouped.select("Month", money(F.col("raw"), 0).alias("Total"), rank.cast("bigint").alias("TotalRank")).orderBy(
        "TotalRank"
    )


def sales_by_product_category(m: SalesModel) -> DataFrame:
    """Units and revenue per category name and calendar year of the order date."""
    yearly = _priced_lines(m).groupBy("ProductID", F.year("OrderDate").cast("bigint").alias("Year")).agg(
        F.sum("QuantityOrdered").alias("Units"), F.sum("amount").alias("raw")
    )
    named = m.Product.join(m.ProductCategory, "ProductCategoryID").select("ProductID", "ProductCategory")
    return (
        yearly.join(named, "ProductID")
        .groupBy("ProductCategory", "Year")
        .agg(F.sum("Units").alias("Units"), money(F.sum("raw"), 2).alias("Total"))
    )


def customer_first_last_order(m: SalesModel) -> DataFrame:
    """First and last order date and number of order lines of each customer with orders."""
    spans = m.items.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("FirstOrderDate"), F.max("OrderDate").alias("LastOrderDate"), F.count("*").alias("OrderLines")
    )
    return m.Customer.select("CustomerID", "FirstName", "LastName").join(spans, "CustomerID")


def products_bought_together(m: SalesModel) -> DataFrame:
    """Pairs of products that customers buy on one day, with the lift over chance.

    Order lines shrink to one row for each basket and product before the pairs are made.
    """
    bought = m.items.select("CustomerID", "OrderDate", "ProductID").distinct()
    alone = bought.groupBy("ProductID").agg(F.count("*").alias("n"))
    total = bought.select("CustomerID", "OrderDate").distinct().count()
    other = bought.withColumnRenamed("ProductID", "OtherID")
    pairs = bought.join(other, ["CustomerID", "OrderDate"]).filter("ProductID < OtherID")
    pairs = pairs.groupBy("ProductID", "OtherID").agg(F.count("*").alias("baskets"))
    named = m.Product.select("ProductID", "ProductName").join(alone, "ProductID")
    pairs = pairs.join(named, "ProductID").join(named.toDF("OtherID", "OtherName", "m"), "OtherID")
    return pairs.select(
        F.least("ProductName", "OtherName").alias("ProductA"), F.greatest("ProductName", "OtherName").alias("ProductB"), "baskets",
        (F.col("baskets").cast("double") * total / (F.col("n").cast("double") * F.col("m"))).alias("lift"),
    )


def reconcile_product_prices(lines: DataFrame) -> DataFrame:
    """Products with order lines that the model charges at another price than their sheet lists."""
    good = good_sheet_lines(lines)
    fields = {"ProductName": "ProductName", "qty": "QuantityOrdered", "date": "OrderDate", "listed": "ProductUnitPrice"}
    items = explode_parallel(good, {name: F.col(ITEMS[field]) for name, field in fields.items()}, "shortest", keep=[])
    priced = items.join(product_lookup(build_dimensions(good, ["ProductCategory", "Product"])["Product"]), "ProductName")
    quantity, charged = F.col("qty").cast("bigint"), F.col("ProductUnitPrice")
    return (
        priced.groupBy("ProductName")
        .agg(
            F.count_if(F.col("listed").cast("double") != charged).alias("differing_lines"),
            money(F.sum(line_amount(quantity, F.col("listed"))), 2).alias("ListedTotal"),
            money(F.sum(line_amount(quantity, charged)), 2).alias("ChargedTotal"),
        )
        .filter("differing_lines > 0")
    )


def file_totals(lines: DataFrame, m: SalesModel) -> DataFrame:
    """Control totals of each sheet file: its data lines, bad lines, order lines and their revenue."""
    files = lines.groupBy("file_id").agg(F.count_if(F.col("line_no") > 0).alias("data_lines"))
    bad = m.bad_lines.groupBy("file_id").agg(F.count("*").alias("bad_lines"))
    sold = _priced_lines(m).groupBy("file_id").agg(F.count("*").alias("order_lines"), money(F.sum("amount"), 2).alias("Total"))
    return files.join(bad, "file_id", "left").join(sold, "file_id", "left").fillna(0)


def longest_order_gap(m: SalesModel) -> DataFrame:
    """Each customer's longest gap in days between consecutive order lines, at its earliest date.

    Lines of one day follow each other with gap 0, so only distinct dates carry positive gaps:
    the facts collapse (map-side) to one row per customer and day with a line count before the
    ``lag`` window runs. The window then sees at most one row per calendar day per customer,
    however many lines a large account has. A customer whose lines share one day yields one row
    per line but the first, gap 0.
    """
    days = m.items.groupBy("CustomerID", "OrderDate").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("CustomerID").orderBy("OrderDate")
    gaps = days.select(
        "CustomerID",
        "OrderDate",
        "lines",
        F.lag("OrderDate").over(w).alias("PreviousOrderDate"),
        F.count(F.lit(1)).over(Window.partitionBy("CustomerID")).alias("n_days"),
    )
    multi_day = gaps.filter(F.col("PreviousOrderDate").isNotNull()).withColumn(
        "gap", F.datediff("OrderDate", "PreviousOrderDate")
    )
    best = multi_day.groupBy("CustomerID").agg(
        F.min_by(F.struct("OrderDate", "PreviousOrderDate", "gap"), F.struct(F.col("gap") * -1, F.col("OrderDate"))).alias("b")
    ).select("CustomerID", "b.OrderDate", "b.PreviousOrderDate", "b.gap")
    one_day = (
        gaps.filter((F.col("n_days") == 1) & (F.col("lines") > 1))
        .select(
            "CustomerID",
            "OrderDate",
            F.col("OrderDate").alias("PreviousOrderDate"),
            F.lit(0).alias("gap"),
            F.explode(F.sequence(F.lit(2), F.col("lines"))).alias("_copy"),
        )
        .drop("_copy")
    )
    rows = best.unionByName(one_day)
    names = m.Customer.join(m.Country.select("CountryID", "Country"), "CountryID").select(
        "CustomerID", "FirstName", "LastName", "Country"
    )
    return (
        rows.join(names, "CustomerID")
        .select(
            "CustomerID", "FirstName", "LastName", "Country", "OrderDate", "PreviousOrderDate",
            F.col("gap").cast("double").alias("MaxDaysWithoutOrder"),
        )
        .orderBy(F.desc("MaxDaysWithoutOrder"), F.desc("CustomerID"))
    )


def all_reports(m: SalesModel, customer_name: str) -> dict[str, DataFrame]:
    """Every report on a model by name; two of them are about one customer."""
    return {
        "customer_order_lines": customer_order_lines(m, customer_name),
        "customer_total": customer_total(m, customer_name),
        "customer_totals": customer_totals(m),
        "region_totals": region_totals(m),
        "country_totals": country_totals(m),
        "country_rank_in_region": country_rank_in_region(m),
        "top_country_per_region": top_country_per_region(m),
        "quarterly_customer_sales": quarterly_customer_sales(m),
        "top_customers_per_quarter": top_customers_per_quarter(m),
        "monthly_sales_rank": monthly_sales_rank(m),
        "longest_order_gap": longest_order_gap(m),
    }


def report_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """``report, row_count, Total``: one row for each report, null where it holds no amounts."""
    rows = []
    for name, report in reports.items():
        amount = next((F.col(one) for one in ("Total", "CountryTotal") if one in report.columns), None)
        total = F.lit(None) if amount is None else F.coalesce(F.sum(amount.cast("decimal(38,2)")), F.lit(0))
        rows.append(report.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"), total.cast("double").alias("Total")))
    return reduce(DataFrame.unionAll, rows)


def key_lookups(m: SalesModel) -> DataFrame:
    """Natural key to the id facts use (the highest), with how many rows carry the key."""
    specs = [
        ("Region", m.Region, F.col("Region"), "RegionID"),
        ("Country", m.Country, F.col("Country"), "CountryID"),
        ("Customer", m.Customer, F.concat_ws(" ", "FirstName", "LastName"), "CustomerID"),
        ("ProductCategory", m.ProductCategory, F.col("ProductCategory"), "ProductCategoryID"),
        ("Product", m.Product, F.col("ProductName"), "ProductID"),
    ]
    parts = [
        key_lookup(df, key, idc).select(F.lit(dim).alias("dimension"), "natural_key", F.col(idc).cast("bigint").alias("id"), "candidates")
        for dim, df, key, idc in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Constraint violations of six tables in the sales layout."""
    return check_constraints(tables, PRIMARY_KEYS, FOREIGN_KEYS)


def delete_region(m: SalesModel, region: str) -> dict[str, DataFrame]:
    """The six tables after deleting the named region and, by cascade, its descendants."""
    removed = m.Region.filter(F.col("Region") == F.lit(region)).select("RegionID")
    return cascade_delete(m.tables(), "Region", removed, PRIMARY_KEYS, FOREIGN_KEYS)


def query_model(spark: SparkSession, m: SalesModel, sql: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL over the six tables, registered as temporary views under their names.

    Values go in as bound parameters (``:name`` markers), never pasted into the text, so a quote
    in a customer name cannot break the statement.
    """
    for name, df in m.tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
