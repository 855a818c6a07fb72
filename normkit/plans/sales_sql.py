"""The sales model and reports stated in plain SQL (DuckDB dialect), over a ``sheet_lines`` view.

Each constant computes what the Spark job of the same name returns, written the direct way: a
global ``row_number()`` for the keys, list functions for the ``;`` lists. They are small-data
statements of the expected results, used to check the Spark plans, not a second engine.
"""

from __future__ import annotations

# White space as Python's str.split() understands it, in RE2 syntax.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NON_WS = WS.replace("[", "[^", 1)

SHEET_FIELDS_SQL = """
data_lines AS (
  SELECT file_id, line_no, line, string_split(line, chr(9)) AS f
  FROM sheet_lines WHERE line_no > 0
),
fields AS (
  SELECT file_id, line_no, line, len(f) AS n_fields,
    nullif(f[1], '') AS Name, nullif(f[2], '') AS Address, nullif(f[3], '') AS City,
    nullif(f[4], '') AS Country, nullif(f[5], '') AS Region, nullif(f[6], '') AS ProductName,
    nullif(f[7], '') AS ProductCategory, nullif(f[8], '') AS ProductCategoryDescription,
    nullif(f[9], '') AS ProductUnitPrice, nullif(f[10], '') AS QuantityOrdered, nullif(f[11], '') AS OrderDate
  FROM data_lines
),
items AS (
  SELECT *, string_split(ProductName, ';') AS names, string_split(ProductCategory, ';') AS cats,
    string_split(ProductCategoryDescription, ';') AS descs, string_split(ProductUnitPrice, ';') AS prices,
    string_split(QuantityOrdered, ';') AS qtys, string_split(OrderDate, ';') AS dates
  FROM fields
),
classified AS (
  SELECT *, CASE
    WHEN n_fields > 11 THEN 'too_many_fields'
    WHEN Name IS NULL OR Address IS NULL OR City IS NULL OR Country IS NULL OR Region IS NULL
      OR ProductName IS NULL OR ProductCategory IS NULL OR ProductCategoryDescription IS NULL
      OR ProductUnitPrice IS NULL OR QuantityOrdered IS NULL OR OrderDate IS NULL THEN 'missing_field'
    WHEN len(descs) < len(cats) OR len(prices) < len(names) OR len(cats) < len(names) THEN 'short_list'
    WHEN len(list_filter(qtys, lambda x: NOT regexp_full_match(x, '[0-9]+'))) > 0 THEN 'bad_quantity'
    WHEN len(list_filter(dates, lambda x: NOT (regexp_full_match(x, '[0-9]{8}') AND substr(x, 1, 4) <> '0000'
      AND try_cast(substr(x, 1, 4) || '-' || substr(x, 5, 2) || '-' || substr(x, 7, 2) AS DATE) IS NOT NULL))) > 0
      THEN 'bad_date'
    WHEN len(list_filter(prices, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) > 0
      THEN 'bad_price'
  END AS reason
  FROM items
)"""

MODEL_SQL = (
    "WITH "
    + SHEET_FIELDS_SQL
    + f""",
named AS (
  SELECT *, coalesce(tok[1], '') AS FirstName, array_to_string(tok[2:], ' ') AS LastName
  FROM (SELECT *, regexp_extract_all(Name, '{NON_WS}+') AS tok FROM classified WHERE reason IS NULL)
),
region AS (
  SELECT row_number() OVER (ORDER BY Region) AS RegionID, Region FROM (SELECT DISTINCT Region FROM named)
),
country_src AS (
  SELECT row_number() OVER (ORDER BY Country, Region) AS CountryID, Country, Region
  FROM (SELECT DISTINCT Country, Region FROM named)
),
country AS (
  SELECT c.CountryID, c.Country, r.RegionID FROM country_src c JOIN region r ON c.Region = r.Region
),
country_by_name AS (SELECT Country, max(CountryID) AS CountryID FROM country GROUP BY Country),
customer_src AS (
  SELECT row_number() OVER (ORDER BY FirstName || ' ' || LastName, Address, City, Country) AS CustomerID,
    FirstName, LastName, Address, City, Country
  FROM (SELECT DISTINCT FirstName, LastName, Address, City, Country FROM named)
),
customer AS (
  SELECT s.CustomerID, s.FirstName, s.LastName, s.Address, s.City, b.CountryID
  FROM customer_src s JOIN country_by_name b ON s.Country = b.Country
),
category AS (
  SELECT row_number() OVER (ORDER BY ProductCategory, ProductCategoryDescription) AS ProductCategoryID,
    ProductCategory, ProductCategoryDescription
  FROM (SELECT DISTINCT cats[i] AS ProductCategory, descs[i] AS ProductCategoryDescription
        FROM (SELECT cats, descs, unnest(generate_series(1, len(cats))) AS i FROM named))
),
category_by_name AS (
  SELECT ProductCategory, max(ProductCategoryID) AS ProductCategoryID FROM category GROUP BY ProductCategory
),
product_src AS (
  SELECT row_number() OVER (ORDER BY ProductName, price_text, ProductCategory) AS ProductID,
    ProductName, price_text, ProductCategory
  FROM (SELECT DISTINCT names[i] AS ProductName, prices[i] AS price_text, cats[i] AS ProductCategory
        FROM (SELECT names, prices, cats, unnest(generate_series(1, len(names))) AS i FROM named))
),
product AS (
  SELECT p.ProductID, p.ProductName, CAST(p.price_text AS DOUBLE) AS ProductUnitPrice,
    c.ProductCategoryID, CAST(p.price_text AS DECIMAL(18, 6)) AS price_dec
  FROM product_src p JOIN category_by_name c ON p.ProductCategory = c.ProductCategory
),
customer_by_name AS (
  SELECT FirstName || ' ' || LastName AS FullName, max(CustomerID) AS CustomerID FROM customer GROUP BY 1
),
product_by_name AS (SELECT ProductName, max(ProductID) AS ProductID FROM product GROUP BY ProductName),
fact_items AS (
  SELECT file_id, line_no, FullName, i, names[i] AS item_name, qtys[i] AS q, dates[i] AS d
  FROM (SELECT file_id, line_no, FirstName || ' ' || LastName AS FullName, names, qtys, dates,
          unnest(generate_series(1, least(len(names), len(qtys), len(dates)))) AS i FROM named)
),
order_detail AS (
  SELECT row_number() OVER (ORDER BY f.file_id, f.line_no, f.i) AS OrderID, cb.CustomerID, pb.ProductID,
    CAST(substr(d, 1, 4) || '-' || substr(d, 5, 2) || '-' || substr(d, 7, 2) AS DATE) AS OrderDate,
    CAST(q AS BIGINT) AS QuantityOrdered
  FROM fact_items f
  JOIN customer_by_name cb ON f.FullName = cb.FullName
  JOIN product_by_name pb ON f.item_name = pb.ProductName
),
amounts AS (
  SELECT o.OrderID, o.CustomerID, o.ProductID, o.OrderDate, o.QuantityOrdered,
    o.QuantityOrdered * p.price_dec AS amount
  FROM order_detail o JOIN product p ON o.ProductID = p.ProductID
),
geo AS (
  SELECT c.CustomerID, c.FirstName || ' ' || c.LastName AS Name, n.Country, r.Region
  FROM customer c JOIN country n ON c.CountryID = n.CountryID JOIN region r ON n.RegionID = r.RegionID
)
"""
)

SCAN_SHEET = (
    "WITH "
    + SHEET_FIELDS_SQL
    + """
SELECT file_id, line_no, Name, Address, City, Country, Region, ProductName, ProductCategory,
  ProductCategoryDescription, ProductUnitPrice, QuantityOrdered, OrderDate
FROM fields WHERE n_fields <= 11
"""
)

SHEET_BAD_LINES = (
    "WITH " + SHEET_FIELDS_SQL + "\nSELECT file_id, line_no, reason, line FROM classified WHERE reason IS NOT NULL\n"
)

SCAN_ORDERED_LINES = """
WITH parts AS (
  SELECT file_id, line_no, string_split(line, chr(9)) AS f FROM sheet_lines WHERE line_no > 0
)
SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) AS seq,
  f[1] AS Name, f[6] AS ProductName, f[10] AS QuantityOrdered, f[11] AS OrderDate
FROM parts WHERE len(f) <= 11
"""

EXPLODE_ORDER_ITEMS = (
    "WITH "
    + SHEET_FIELDS_SQL
    + """
SELECT file_id, line_no, CAST(i AS INTEGER) AS pos, names[i] AS ProductName, cats[i] AS ProductCategory,
  descs[i] AS ProductCategoryDescription, prices[i] AS ProductUnitPrice, qtys[i] AS QuantityOrdered,
  dates[i] AS OrderDate, i <= least(len(names), len(qtys), len(dates)) AS in_fact
FROM (SELECT *, unnest(generate_series(1, len(names))) AS i FROM classified WHERE reason IS NULL)
"""
)

SPLIT_CUSTOMER_NAMES = (
    "WITH "
    + SHEET_FIELDS_SQL
    + f"""
SELECT Name, coalesce(tok[1], '') AS FirstName, array_to_string(tok[2:], ' ') AS LastName,
  coalesce(tok[1], '') || ' ' || array_to_string(tok[2:], ' ') AS FullName
FROM (SELECT Name, regexp_extract_all(Name, '{NON_WS}+') AS tok
      FROM (SELECT DISTINCT Name FROM classified WHERE reason IS NULL))
"""
)

DIM_REGION = MODEL_SQL + "SELECT RegionID, Region FROM region"
DIM_COUNTRY = MODEL_SQL + "SELECT CountryID, Country, RegionID FROM country"
DIM_CUSTOMER = MODEL_SQL + "SELECT CustomerID, FirstName, LastName, Address, City, CountryID FROM customer"
DIM_CATEGORY = MODEL_SQL + "SELECT ProductCategoryID, ProductCategory, ProductCategoryDescription FROM category"
DIM_PRODUCT = MODEL_SQL + "SELECT ProductID, ProductName, ProductUnitPrice, ProductCategoryID FROM product"
FACT_ORDER_DETAIL = MODEL_SQL + "SELECT OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered FROM order_detail"

MODEL_ROW_COUNTS = (
    MODEL_SQL
    + """
SELECT 'Region' AS table_name, count(*) AS row_count FROM region
UNION ALL SELECT 'Country', count(*) FROM country
UNION ALL SELECT 'Customer', count(*) FROM customer
UNION ALL SELECT 'ProductCategory', count(*) FROM category
UNION ALL SELECT 'Product', count(*) FROM product
UNION ALL SELECT 'OrderDetail', count(*) FROM order_detail
"""
)

KEY_LOOKUPS = (
    MODEL_SQL
    + """
SELECT 'Region' AS dimension, Region AS natural_key, max(RegionID) AS id, count(*) AS candidates FROM region GROUP BY 2
UNION ALL SELECT 'Country', Country, max(CountryID), count(*) FROM country GROUP BY 2
UNION ALL SELECT 'Customer', FirstName || ' ' || LastName, max(CustomerID), count(*) FROM customer GROUP BY 2
UNION ALL SELECT 'ProductCategory', ProductCategory, max(ProductCategoryID), count(*) FROM category GROUP BY 2
UNION ALL SELECT 'Product', ProductName, max(ProductID), count(*) FROM product GROUP BY 2
"""
)


def _constraint_rows(table: str, columns: list[str], source: str) -> str:
    nulls = "\n".join(
        f"UNION ALL SELECT '{table}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {source}"
        for c in columns
    )
    pk = columns[0]
    dupes = (
        f"UNION ALL SELECT '{table}', 'primary_key', '{pk}', coalesce(sum(n), 0) "
        f"FROM (SELECT count(*) AS n FROM {source} GROUP BY {pk} HAVING count(*) > 1)"
    )
    return nulls + "\n" + dupes


CHECK_CONSTRAINTS = (
    MODEL_SQL
    + "SELECT 'Region' AS table_name, 'foreign_key' AS constraint_type, 'none' AS column_name, 0 AS violations WHERE false\n"
    + "\n".join(
        _constraint_rows(t, cols, src)
        for t, cols, src in [
            ("Region", ["RegionID", "Region"], "region"),
            ("Country", ["CountryID", "Country", "RegionID"], "country"),
            ("Customer", ["CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"], "customer"),
            ("ProductCategory", ["ProductCategoryID", "ProductCategory", "ProductCategoryDescription"], "category"),
            ("Product", ["ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"], "product"),
            ("OrderDetail", ["OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered"], "order_detail"),
        ]
    )
    + """
UNION ALL SELECT 'Country', 'foreign_key', 'RegionID', count(*) FROM country c
  WHERE RegionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM region p WHERE p.RegionID = c.RegionID)
UNION ALL SELECT 'Customer', 'foreign_key', 'CountryID', count(*) FROM customer c
  WHERE CountryID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country p WHERE p.CountryID = c.CountryID)
UNION ALL SELECT 'Product', 'foreign_key', 'ProductCategoryID', count(*) FROM product c
  WHERE ProductCategoryID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category p WHERE p.ProductCategoryID = c.ProductCategoryID)
UNION ALL SELECT 'OrderDetail', 'foreign_key', 'CustomerID', count(*) FROM order_detail c
  WHERE CustomerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer p WHERE p.CustomerID = c.CustomerID)
UNION ALL SELECT 'OrderDetail', 'foreign_key', 'ProductID', count(*) FROM order_detail c
  WHERE ProductID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.ProductID = c.ProductID)
"""
)


def cascade_delete_counts(region: str) -> str:
    """Row counts of the six tables after deleting ``region`` and its descendants."""
    quoted = region.replace("'", "''")
    return (
        MODEL_SQL
        + f""",
gone_region AS (SELECT RegionID FROM region WHERE Region = '{quoted}'),
gone_country AS (SELECT CountryID FROM country WHERE RegionID IN (SELECT RegionID FROM gone_region)),
gone_customer AS (SELECT CustomerID FROM customer WHERE CountryID IN (SELECT CountryID FROM gone_country))
SELECT 'Region' AS table_name, count(*) AS row_count FROM region WHERE RegionID NOT IN (SELECT RegionID FROM gone_region)
UNION ALL SELECT 'Country', count(*) FROM country WHERE CountryID NOT IN (SELECT CountryID FROM gone_country)
UNION ALL SELECT 'Customer', count(*) FROM customer WHERE CustomerID NOT IN (SELECT CustomerID FROM gone_customer)
UNION ALL SELECT 'ProductCategory', count(*) FROM category
UNION ALL SELECT 'Product', count(*) FROM product
UNION ALL SELECT 'OrderDetail', count(*) FROM order_detail WHERE CustomerID NOT IN (SELECT CustomerID FROM gone_customer)
"""
    )


CASCADE_DELETE_NORTHERN_REACH = cascade_delete_counts("Northern Reach")

ORDER_LINES_FLAT = (
    MODEL_SQL
    + """
SELECT o.OrderID, g.Name, c.Address, c.City, g.Country, g.Region, p.ProductName, p.ProductUnitPrice,
  k.ProductCategory, k.ProductCategoryDescription, o.QuantityOrdered, o.OrderDate
FROM order_detail o
JOIN geo g ON o.CustomerID = g.CustomerID
JOIN customer c ON o.CustomerID = c.CustomerID
JOIN product p ON o.ProductID = p.ProductID
JOIN category k ON p.ProductCategoryID = k.ProductCategoryID
"""
)


def customer_order_lines(name: str) -> str:
    quoted = name.replace("'", "''")
    return (
        MODEL_SQL
        + f"""
SELECT g.Name, p.ProductName, a.OrderDate, p.ProductUnitPrice, a.QuantityOrdered,
  CAST(round(a.amount, 2) AS DOUBLE) AS Total
FROM amounts a JOIN geo g ON a.CustomerID = g.CustomerID JOIN product p ON a.ProductID = p.ProductID
WHERE g.Name = '{quoted}'
"""
    )


def customer_total(name: str) -> str:
    quoted = name.replace("'", "''")
    return (
        MODEL_SQL
        + f"""
SELECT DISTINCT Name, Total FROM (
  SELECT g.Name, CAST(round(sum(a.amount), 2) AS DOUBLE) AS Total
  FROM amounts a JOIN geo g ON a.CustomerID = g.CustomerID
  WHERE g.Name = '{quoted}' GROUP BY g.CustomerID, g.Name)
"""
    )


DEFAULT_CUSTOMER = "Harbor Supply Collective"
CUSTOMER_ORDER_LINES = customer_order_lines(DEFAULT_CUSTOMER)
CUSTOMER_TOTAL = customer_total(DEFAULT_CUSTOMER)

CUSTOMER_TOTALS = (
    MODEL_SQL
    + """
SELECT DISTINCT Name, Total FROM (
  SELECT g.Name, CAST(round(sum(a.amount), 2) AS DOUBLE) AS Total
  FROM amounts a JOIN geo g ON a.CustomerID = g.CustomerID GROUP BY g.CustomerID, g.Name)
ORDER BY Total DESC
"""
)

REGION_TOTALS = (
    MODEL_SQL
    + """
SELECT g.Region, CAST(round(sum(a.amount), 2) AS DOUBLE) AS Total
FROM amounts a JOIN geo g ON a.CustomerID = g.CustomerID
GROUP BY g.Region ORDER BY Total DESC
"""
)

COUNTRY_TOTALS = (
    MODEL_SQL
    + """
SELECT g.Country, CAST(round(sum(a.amount), 0) AS DOUBLE) AS CountryTotal
FROM amounts a JOIN geo g ON a.CustomerID = g.CustomerID
GROUP BY g.Country ORDER BY CountryTotal DESC
"""
)

COUNTRY_RANK_IN_REGION = (
    MODEL_SQL
    + """
SELECT Region, Country, CAST(round(raw, 0) AS DOUBLE) AS CountryTotal,
  rank() OVER (PARTITION BY Region ORDER BY raw DESC) AS CountryRegionalRank
FROM (SELECT g.Region, g.Country, sum(a.amount) AS raw
      FROM amounts a JOIN geo g ON a.CustomerID = g.CustomerID GROUP BY g.Region, g.Country)
ORDER BY Region
"""
)

TOP_COUNTRY_PER_REGION = (
    "SELECT * FROM ("
    + COUNTRY_RANK_IN_REGION.replace("ORDER BY Region\n", "")
    + ") WHERE CountryRegionalRank = 1 ORDER BY Region"
)

QUARTERLY_CUSTOMER_SALES = (
    MODEL_SQL
    + """
SELECT 'Q' || CAST(quarter(OrderDate) AS VARCHAR) AS Quarter, CAST(year(OrderDate) AS BIGINT) AS Year,
  CustomerID, CAST(round(sum(amount), 0) AS DOUBLE) AS Total
FROM amounts GROUP BY 1, 2, 3 ORDER BY Year, Quarter
"""
)

TOP_CUSTOMERS_PER_QUARTER = (
    "SELECT * FROM (SELECT *, rank() OVER (PARTITION BY Year, Quarter ORDER BY Total DESC) AS CustomerRank FROM ("
    + QUARTERLY_CUSTOMER_SALES.replace("ORDER BY Year, Quarter\n", "")
    + ")) WHERE CustomerRank <= 5 ORDER BY Year, Quarter"
)

MONTHLY_SALES_RANK = (
    MODEL_SQL
    + """
SELECT Month, CAST(Total AS DOUBLE) AS Total, rank() OVER (ORDER BY Total DESC) AS TotalRank
FROM (SELECT monthname(OrderDate) AS Month, sum(round(amount, 0)) AS Total FROM amounts GROUP BY 1)
ORDER BY TotalRank
"""
)

LONGEST_ORDER_GAP = (
    MODEL_SQL
    + """,
lagged AS (
  SELECT CustomerID, OrderDate, lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate, OrderID) AS prev
  FROM order_detail
),
gaps AS (
  SELECT *, date_diff('day', prev, OrderDate) AS gap FROM lagged WHERE prev IS NOT NULL
),
widest AS (
  SELECT * FROM (SELECT *, max(gap) OVER (PARTITION BY CustomerID) AS top FROM gaps) WHERE gap = top
),
earliest AS (
  SELECT * FROM (SELECT *, min(OrderDate) OVER (PARTITION BY CustomerID) AS first_day FROM widest)
  WHERE OrderDate = first_day
)
SELECT e.CustomerID, c.FirstName, c.LastName, n.Country, e.OrderDate, e.prev AS PreviousOrderDate,
  CAST(e.gap AS DOUBLE) AS MaxDaysWithoutOrder
FROM earliest e JOIN customer c ON e.CustomerID = c.CustomerID JOIN country n ON c.CountryID = n.CountryID
ORDER BY MaxDaysWithoutOrder DESC, CustomerID DESC
"""
)

REGION_LINES = (
    MODEL_SQL
    + """
SELECT g.Region, count(*) AS order_lines, sum(o.QuantityOrdered) AS units
FROM order_detail o JOIN geo g ON o.CustomerID = g.CustomerID
WHERE o.QuantityOrdered >= 1
GROUP BY g.Region
"""
)
