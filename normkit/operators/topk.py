"""Top-k per group with ties, exact, without sending a whole group to one task.

``rank() <= k`` over a window partitioned only by the group puts every row of a group in one
task; with few groups (calendar quarters, regions) and many rows per group that is a handful of
tasks doing all the work. Here rows are first ranked inside ``(group, bucket)``, where the bucket
is a hash of a row key, and only rows with a bucket rank of at most ``k`` survive. Every row whose
rank in its group is at most ``k`` survives (fewer than ``k`` rows of its bucket beat it), and so
does every row that beats it, so ranking the survivors per group gives the exact ranks of the
answer. At most ``buckets * (k + ties)`` rows per group reach the second window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normkit.session import shuffle_partitions


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    k: int,
    rank_col: str,
    bucket_cols: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Rows whose ``rank_col`` (1 + the rows of the same group with a larger ``order_col``) is at
    most ``k``; equal values share a rank, so a group can return more than ``k`` rows."""
    n = buckets or shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_cols]), F.lit(n))
    local = Window.partitionBy(*group_cols, "_topk_bucket").orderBy(F.desc(order_col))
    candidates = (
        df.withColumn("_topk_bucket", bucket)
        .withColumn("_topk_rank", F.rank().over(local))
        .filter(F.col("_topk_rank") <= k)
        .drop("_topk_bucket", "_topk_rank")
    )
    overall = Window.partitionBy(*group_cols).orderBy(F.desc(order_col))
    return candidates.withColumn(rank_col, F.rank().over(overall).cast("bigint")).filter(F.col(rank_col) <= k)
