"""Raw text files (sales sheets, variant call files, plain or gzip) as ``file_id, line_no,
loaded_at, line`` rows, the layout every line-based job reads.

Text sources have no row index, so file order is rebuilt: each line carries its file's path, the
start of the split it was read from and a row id that grows within a task. Sorting on (split
start, row id) inside a file restores file order however the file was split, and dense keys per
file turn that order into 0-based line numbers without any task holding a whole file beyond
what the reader itself needs (a gzip file is one split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normkit.operators.dense_ids import dense_ids
from normkit.session import shuffle_partitions


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the files under ``paths``; ``loaded_at`` is the file's modification time."""
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    # A plain scan knows its split count without running anything; keep ranges about split-sized.
    splits = raw.rdd.getNumPartitions()
    numbered = dense_ids(
        raw, ["_split", "_row"], "_n", group_col="file_id",
        num_partitions=max(splits, shuffle_partitions(spark)), broadcast_offsets=False,
    )
    return numbered.select("file_id", (F.col("_n") - 1).alias("line_no"), "loaded_at", "line")


def read_gradebook_csv(spark: SparkSession, path: str, score_columns: Sequence[str]) -> DataFrame:
    """A headered gradebook CSV with every column read as text (numbers, blanks and the
    ``AI_ISSUE`` marker share the score columns).

    A quote inside a quoted value is doubled, and such a value may hold line breaks. A quoted empty
    value is an empty string; one without quotes is null.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue="\0", emptyValue="")
    df = reader.csv(path)
    header = df.columns
    missing = [c for c in score_columns if c not in header]
    if missing:
        raise ValueError(f"gradebook file lacks score columns {missing}")
    return df
