"""Region sales totals kept current while sales sheet files arrive.

The totals depend on every file seen so far: the key that a customer or product name resolves to
is the highest-sorting tuple carrying that name, and a later file can bring a higher one. So the
stream keeps, per natural key, exactly what resolution needs:

* per (customer full name, product name): the summed quantity of the purchased items;
* per customer full name: the highest ``(Address, City, Country)``;
* per country name: the highest region name;
* per product name: the highest ``(price text, category)``.

All four are one aggregation (``sum`` and ``max``) over a tagged union. Each micro-batch aggregates only
its own lines and stores the result in a folder of its own, ``<out_dir>/keys/batch_id=<n>``, so a batch
costs the same however much arrived before it. :func:`read_region_totals` sums up the stored keys and
resolves them: its totals cover every batch finished by then. A batch that runs again after a restart
rewrites its own folder, so lines are counted once, and bad lines go to a quarantine folder through the
exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from normkit.functions.numeric import PRICE_TYPE, QUANTITY_TYPE, line_amount, money
from normkit.sources.sheet import ITEMS, classify_sheet_lines, good_sheet_lines

SHEET_LINES_SCHEMA = "file_id string, line_no bigint, loaded_at timestamp, line string"
_TOP = "struct<a:string,b:string,c:string>"


def _key_rows(good: DataFrame) -> DataFrame:
    """One tagged row per natural key a good line carries: ``kind, k1, k2, qty, top``."""
    def row(kind, k1, k2=None, qty=None, a=None, b=None, c=None):
        def s(v):
            return v if v is not None else F.lit(None).cast("string")

        return F.struct(
            F.lit(kind).alias("kind"),
            s(k1).alias("k1"),
            s(k2).alias("k2"),
            (qty if qty is not None else F.lit(None)).cast(QUANTITY_TYPE).alias("qty"),
            F.struct(s(a).alias("a"), s(b).alias("b"), s(c).alias("c")).alias("top"),
        )

    names, qty = F.col(ITEMS["ProductName"]), F.col(ITEMS["QuantityOrdered"])
    price, cat = F.col(ITEMS["ProductUnitPrice"]), F.col(ITEMS["ProductCategory"])
    in_fact = F.least(F.size(names), F.size(qty), F.size(ITEMS["OrderDate"]))
    rows = F.concat(
        F.array(row("customer", F.col("FullName"), a=F.col("Address"), b=F.col("City"), c=F.col("Country"))),
        F.array(row("country", F.col("Country"), a=F.col("Region"))),
        F.transform(names, lambda n, i: row("product", n, a=F.get(price, i), b=F.get(cat, i))),
        F.transform(F.slice(names, 1, in_fact), lambda n, i: row("pair", F.col("FullName"), n, qty=F.get(qty, i))),
    )
    return good.select(F.inline(rows))


def resolution_state(lines: DataFrame) -> DataFrame:
    """The aggregated state: ``kind, k1, k2, qty, top`` (see the module text)."""
    keys = _key_rows(good_sheet_lines(lines))
    return keys.groupBy("kind", "k1", "k2").agg(F.sum("qty").alias("qty"), F.max("top").alias("top"))


def _merged(states: DataFrame) -> DataFrame:
    """One aggregated state from those of all batches."""
    return states.groupBy("kind", "k1", "k2").agg(F.sum("qty").alias("qty"), F.max("top").alias("top"))


def totals_from_state(state: DataFrame) -> DataFrame:
    """``Region, Total`` from the aggregated state, rounded half away from zero to cents."""
    pairs = state.filter(F.col("kind") == "pair").select(
        F.col("k1").alias("FullName"), F.col("k2").alias("ProductName"), "qty"
    )
    customers = state.filter(F.col("kind") == "customer").select(
        F.col("k1").alias("FullName"), F.col("top.c").alias("Country")
    )
    countries = state.filter(F.col("kind") == "country").select(F.col("k1").alias("Country"), F.col("top.a").alias("Region"))
    products = state.filter(F.col("kind") == "product").select(
        F.col("k1").alias("ProductName"), F.col("top.a").cast(PRICE_TYPE).alias("price")
    )
    per_customer = (
        pairs.join(products, "ProductName")
        .groupBy("FullName")
        .agg(F.sum(line_amount(F.col("qty"), F.col("price"))).alias("raw"))
    )
    return (
        per_customer.join(customers, "FullName")
        .join(countries, "Country")
        .groupBy("Region")
        .agg(F.sum("raw").alias("raw"))
        .select("Region", money(F.col("raw"), 2).alias("Total"))
    )


def start_region_totals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the totals query and the quarantine query over sheet files landing in ``landing_dir``.

    Each file in ``landing_dir`` holds whole sheets (rows of ``file_id, line_no, loaded_at,
    line``); files are taken in arrival order. Every micro-batch adds its keys to ``<out_dir>/keys``, from
    which :func:`read_region_totals` makes the totals, and its bad lines to ``<out_dir>/_quarantine``.
    With ``available_now`` the queries process what has landed and stop; otherwise they keep running.
    """
    out = out_dir.rstrip("/")
    ckpt = checkpoint_dir.rstrip("/")
    lines = (
        spark.readStream.schema(SHEET_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        resolution_state(batch).write.mode("overwrite").parquet(f"{out}/keys/batch_id={batch_id}")

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")

    totals = trigger(
        lines.writeStream.foreachBatch(keep).option("checkpointLocation", f"{ckpt}/keys")
    ).start()
    bad = classify_sheet_lines(lines).filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")
    quarantine = trigger(
        bad.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{ckpt}/quarantine")
        .option("path", f"{out}/_quarantine")
    ).start()
    return [totals, quarantine]


def read_region_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``Region, Total`` over all batches finished so far, largest first."""
    return totals_from_state(_merged(spark.read.parquet(f"{out_dir.rstrip('/')}/keys"))).orderBy(F.desc("Total"))
