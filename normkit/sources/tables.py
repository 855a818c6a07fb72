"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normkit.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; filters and column pruning reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread the rows of a table over every core if a few splits of its scan hold most of them.

    Small text tables whose parsing is CPU-heavy can arrive as one or two splits; a round-robin repartition
    then costs one cheap shuffle and lets every core parse. Large ones have many splits, but a Parquet row
    group is read by one task whatever its size, so most splits may be empty. Such a table is dealt out by
    ``keys`` and stored once in the checkpoint folder, as jobs read it several times. Rows are counted from
    the files' footers; a table that is spread well enough is returned unchanged.
    """
    spark = df.sparkSession
    cores, splits = spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if splits < cores:
        return df.repartition(cores)
    sizes = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count("*").alias("n"))
    largest, rows = sizes.agg(F.max("n"), F.sum("n")).first()
    if (largest or 0) * cores <= 2 * (rows or 0):
        return df
    path = scratch_path(spark, "spread")
    df.repartition(splits, *keys).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
