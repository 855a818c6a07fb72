"""General normalization steps: number a dimension, look keys up, resolve them, and explode
parallel lists.

They are the building blocks of the sales tables and the student tables, usable on any
DataFrame: a dimension is the distinct natural tuples numbered 1..n in sort order; a lookup maps
each natural key to one id (the highest, so a name carried by several tuples never multiplies
the rows that join to it); resolving swaps keys for ids and sets aside rows whose key is unknown;
exploding pairs several lists item by item under one of three length rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normkit.operators.dense_ids import dense_ids

EXPLODE_MODES = ("first", "shortest", "broadcast")


def build_dimension(df: DataFrame, columns: Sequence[str], id_col: str, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Distinct ``columns`` tuples with ``id_col`` numbering them 1..n in ``order_by`` order
    (the columns themselves by default)."""
    distinct = df.select(*columns).distinct()
    return dense_ids(distinct, list(order_by) if order_by else list(columns), id_col).select(id_col, *columns)


def key_lookup(dim: DataFrame, natural_key: str | Column, id_col: str, key_name: str = "natural_key") -> DataFrame:
    """``key_name -> id_col``: the highest id among the rows carrying each natural key, and
    ``candidates``, how many rows carry it (above 1 marks a clash)."""
    key = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    return dim.groupBy(key.alias(key_name)).agg(
        F.max(id_col).alias(id_col), F.count(F.lit(1)).cast("bigint").alias("candidates")
    )


def resolve_keys(df: DataFrame, lookup: DataFrame, key: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``(resolved, rejected)``: rows of ``df`` with ``id_col`` from ``lookup`` joined on ``key``,
    and the rows whose key has no id (pass them to :func:`require_resolved` to stop on them, or
    keep them as a quarantine)."""
    joined = df.join(lookup.select(key, id_col), key, "left")
    return joined.filter(F.col(id_col).isNotNull()), joined.filter(F.col(id_col).isNull()).drop(id_col)


def require_resolved(rejected: DataFrame, what: str) -> None:
    """Raise when any row could not be resolved (one row is enough to tell)."""
    if rejected.limit(1).count():
        raise ValueError(f"unknown {what} keys, e.g. {rejected.first().asDict()}")


def explode_parallel(
    df: DataFrame,
    lists: Mapping[str, Column],
    mode: str,
    keep: Sequence[str | Column] = (),
    pos_col: str = "pos",
) -> DataFrame:
    """One row per item position of several lists, paired by position (``pos_col`` 0-based).

    ``first``: positions of the first list; a shorter list gives null there.
    ``shortest``: positions up to the shortest list.
    ``broadcast``: positions of the first list; a list with exactly one item gives that item at
    every position, others pair by position (null where shorter).
    """
    if mode not in EXPLODE_MODES:
        raise ValueError(f"mode must be one of {EXPLODE_MODES}")
    names = list(lists)
    staged = df.select(*keep, *[c.alias(f"_xp_{n}") for n, c in lists.items()])
    first = F.col(f"_xp_{names[0]}")
    if mode == "shortest":
        n = F.least(*[F.size(f"_xp_{name}") for name in names])
        first = F.slice(first, 1, n)
    exploded = staged.select("*", F.posexplode(first).alias(pos_col, "_xp_item"))
    i = F.col(pos_col)

    def item(name: str) -> Column:
        arr = F.col(f"_xp_{name}")
        if mode == "broadcast":
            return F.get(arr, F.when(F.size(arr) == 1, F.lit(0)).otherwise(i))
        return F.get(arr, i)

    kept = [c for c in staged.columns if not c.startswith("_xp_")]
    return exploded.select(*kept, i.alias(pos_col), F.col("_xp_item").alias(names[0]), *[item(n).alias(n) for n in names[1:]])
