"""Readers for raw files: text lines in file order (plain and gzip, split or not) and CSV."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from normkit.plans import gradebook as gb
from normkit.sources.tables import spread
from normkit.sources.text_files import read_gradebook_csv, read_text_lines


def test_text_lines_keep_file_order(spark, tmp_path):
    # Made-up file contents: numbered lines, one plain and one gzip file.
    plain = [f"line {i}\t" + "x" * (i % 50) for i in range(3000)]
    packed = [f"record {i}" for i in range(500)]
    (tmp_path / "a.tsv").write_text("\n".join(plain) + "\n")
    with gzip.open(tmp_path / "b.vcf.gz", "wt") as fh:
        fh.write("\n".join(packed) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_text_lines(spark, str(tmp_path))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_id"]), {})[r["line_no"]] = r["line"]
    assert by_file["a.tsv"] == dict(enumerate(plain))
    assert by_file["b.vcf.gz"] == dict(enumerate(packed))


def test_gradebook_csv_reads_scores_as_text(spark, data_root, tmp_path):
    book = spark.read.parquet(os.path.join(data_root, "sf0.001", "gradebook_rows.parquet"))
    out = str(tmp_path / "book")
    book.write.option("header", "true").csv(out)
    back = read_gradebook_csv(spark, out, gb.SCORE_COLUMNS)
    assert dict(back.dtypes)["Hw1"] == "string"
    typed = back.withColumn("row_no", F.col("row_no").cast("bigint"))
    assert gb.impute_row_mean(typed).count() == gb.impute_row_mean(book).count()


def test_rows_of_one_large_row_group_are_spread(spark, tmp_path):
    rows = spark.range(40_000).select(F.lit("f").alias("file_id"), F.col("id").alias("line_no"), F.sha2(F.col("id").cast("string"), 512).alias("line"))
    rows.coalesce(1).write.parquet(str(tmp_path / "lines"))
    cores, size = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(5_000_000 // (2 * cores)))
    try:
        table = spark.read.parquet(str(tmp_path / "lines"))
        assert table.rdd.getNumPartitions() >= cores
        found = spread(table, "file_id", "line_no")
        sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 40_000 and max(sizes) * cores <= 2 * 40_000
        assert found.exceptAll(table).isEmpty() and found.schema == table.schema
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
