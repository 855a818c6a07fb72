"""Data checks for NOT NULL, primary key and foreign key constraints, and cascading deletes.

Spark tables carry no enforced constraints, so they are checked on the data. Each check is a
single aggregate (null counts for all columns of a table in one pass, a grouped count for
duplicate keys, an anti join for orphans); the union of the one-row results runs as one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = ["table_name", "constraint_type", "column_name", "violations"]


def check_constraints(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    foreign_keys: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """One row per table and constraint with the number of offending rows.

    ``not_null``: rows with a null in the column, for every column. ``primary_key``: rows whose
    key value occurs more than once, every such row counted. ``foreign_key``: child rows whose
    non-null key matches no parent key. ``foreign_keys`` holds ``(child, column, parent)``;
    the parent column is the parent's primary key.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        null_counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        stacked = null_counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                        for c in df.columns
                    ]
                )
            )
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), F.lit("not_null").alias("constraint_type"), "column_name", "violations"))
        pk = primary_keys[name]
        dupes = (
            df.groupBy(pk)
            .count()
            .filter(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
        )
        parts.append(dupes.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("constraint_type"), F.lit(pk).alias("column_name"), "violations"))
    for child, col, parent in foreign_keys:
        pk = primary_keys[parent]
        parent_keys = tables[parent].select(F.col(pk).alias(col))
        orphans = (
            tables[child]
            .select(col)
            .filter(F.col(col).isNotNull())
            .join(parent_keys, col, "left_anti")
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        )
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("constraint_type"), F.lit(col).alias("column_name"), "violations"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(*_SCHEMA)


def cascade_delete(
    tables: Mapping[str, DataFrame],
    root: str,
    removed_root_keys: DataFrame,
    primary_keys: Mapping[str, str],
    foreign_keys: Sequence[tuple[str, str, str]],
) -> dict[str, DataFrame]:
    """Remove the ``root`` rows whose primary key is in ``removed_root_keys`` and, down the
    foreign keys, every descendant row (``ON DELETE CASCADE``).

    Rows are only removed, never changed. A child row is removed when its key names a removed
    parent row; rows whose key names no parent at all are kept. Returns new DataFrames.
    """
    removed: dict[str, DataFrame] = {root: removed_root_keys.select(F.col(primary_keys[root]))}
    result = dict(tables)
    result[root] = tables[root].join(removed[root], primary_keys[root], "left_anti")
    pending = [root]
    while pending:
        parent = pending.pop(0)
        for child, col, par in foreign_keys:
            if par != parent:
                continue
            gone = removed[parent].select(F.col(primary_keys[parent]).alias(col))
            child_df = result[child]
            removed_child = child_df.join(gone, col, "left_semi").select(primary_keys[child])
            removed[child] = removed_child if child not in removed else removed[child].unionByName(removed_child)
            result[child] = child_df.join(gone, col, "left_anti")
            pending.append(child)
    return result
