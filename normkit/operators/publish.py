"""Writing result tables so that a rerun, or a run restarted after a stop, gives the same files.

:func:`write_tables` replaces single tables. A :class:`TableSet` publishes several at once: readers see all
tables of the last finished publication or all of the one before, never a mixture.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write every table to ``<out_dir>/<name>`` replacing an earlier copy; returns the paths.

    Each write is a whole-table overwrite committed by Spark's output committer, so a rerun after
    a failure replaces partial output instead of appending to it.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths


def row_counts(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """``table_name, row_count`` of written tables, counted from the files."""
    rows = [(name, spark.read.format(fmt).load(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


class TableSet:
    """Tables in one folder that change together.

    Every publication writes new folders and then adds one file to the log ``_published``: for each table,
    the folders that hold it now. That file is the only thing that makes the new rows count, so a stop at
    any earlier point leaves the set as it was. Additions keep the folders written before and add their own;
    rows once written are never written again. One writer at a time; old folders stay for readers that still
    use them.
    """

    _LOG = "version bigint, table_name string, folders array<string>"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _last(self) -> tuple[int, dict[str, list[str]]]:
        try:
            log = self.spark.read.schema(self._LOG).parquet(f"{self.path}/_published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        version = log.agg(F.max("version")).first()[0] or 0
        return version, {row.table_name: row.folders for row in log.filter(F.col("version") == version).collect()}

    def publish(
        self, tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], add: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Replace the set by ``tables``; returns the rows written.

        With ``add``, the rows of the tables named there are put to those already held, and tables that are
        not given stay. A table given as a function is made from the rows of the tables before it, as written.
        """
        version, held = self._last()
        mark = f"published={version + 1}-{uuid.uuid4().hex[:8]}"
        # Quarantined lines lie apart from the tables, as in all other output folders.
        places = {name: f"_quarantine/{name}/{mark}" if name.endswith("_bad_lines") else f"{name}/{mark}" for name in tables}
        written: dict[str, DataFrame] = {}
        for name, table in tables.items():
            df = table(written) if callable(table) else table
            df.write.parquet(f"{self.path}/{places[name]}")
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.path}/{places[name]}")
        folders = held if add else {}
        rows = [(version + 1, name, [*(folders.get(name, []) if name in add else []), places[name]]) for name in tables]
        rows += [(version + 1, name, kept) for name, kept in folders.items() if name not in tables]
        self.spark.createDataFrame(rows, self._LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/_published")
        return written

    def tables(self) -> dict[str, DataFrame]:
        """The tables as last published; an empty dictionary if nothing was."""
        return {name: self.spark.read.parquet(*(f"{self.path}/{one}" for one in folders)) for name, folders in self._last()[1].items()}


def table_counts(tables: Mapping[str, DataFrame], count_name: str = "row_count") -> DataFrame:
    """``table_name`` and the number of rows of each table, counted in one job."""
    counts = [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    every = next(iter(tables.values())).sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    union = counts[0]
    for one in counts[1:]:
        union = union.unionAll(one)
    found = union.groupBy("table_name").agg(F.count("*").alias(count_name))
    return every.join(found, "table_name", "left").select("table_name", F.coalesce(count_name, F.lit(0)).alias(count_name))
