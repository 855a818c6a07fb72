"""Dense, ordered surrogate keys (1..n in sort order) without a single-partition window.

A global ``row_number()`` pulls every row into one task. Here rows are range-partitioned on the
sort key and sorted within each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, row counter in the low 33
bits), and each partition's offset is the running sum of the row counts of the partitions before
it. Only one row per partition (and group) ever leaves the executors, so with a fixed set of
groups the offsets table is bounded by the partition count and is broadcast.

Range boundaries are sampled, so two evaluations could cut the data differently. The tagged rows
are therefore checkpointed to the session's reliable checkpoint folder before the counts are
taken: the keys are computed from one fixed materialisation and survive the loss of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normkit.session import checkpoint_root, shuffle_partitions

_PART = "_dk_part"
_ROW = "_dk_row"


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    group_col: str | None = None,
    num_partitions: int | None = None,
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n in ascending ``order_by`` order.

    With ``group_col`` the numbering restarts at 1 for every value of that column (several small
    dimensions can then be numbered in one pass). ``order_by`` should be a total order; ties get
    distinct but arbitrary numbers.

    ``num_partitions`` defaults to ``spark.sql.shuffle.partitions``; size it to the data. The
    offsets table has one row per partition and group: broadcast by default, which suits a
    fixed, small set of groups; pass ``broadcast_offsets=False`` when the groups grow with the
    data (one per file, say) and adaptive execution then picks the join from measured sizes. Asking a shuffled input for its
    partition count would run its shuffles under adaptive execution, so it is not done here.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    keys = ([F.col(group_col)] if group_col else []) + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    group_keys = [_PART] + ([group_col] if group_col else [])
    counts = tagged.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_dk_n"), F.min(_ROW).alias("_dk_first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    if group_col:
        before = Window.partitionBy(group_col).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_dk_off", F.coalesce(F.sum("_dk_n").over(before), F.lit(0)))
    offsets = offsets.select(*group_keys, "_dk_off", "_dk_first")
    joined = tagged.join(F.broadcast(offsets) if broadcast_offsets else offsets, group_keys)
    # Within one partition the rows of a group are contiguous, so the distance from the group's
    # first row counter is the row's rank inside the group and partition.
    return joined.withColumn(
        id_col, (F.col("_dk_off") + (F.col(_ROW) - F.col("_dk_first")) + 1).cast("bigint")
    ).drop(_PART, _ROW, "_dk_off", "_dk_first")
