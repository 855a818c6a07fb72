"""Parsing of VCF ``INFO`` text (``key=value;key=;FLAG;key=.``) with native string and array
functions.

An item is the text between two ``;``. A valued item has an ``=``: its key is the text before the
first ``=`` and its value the rest, which may hold more ``=``. Bare flags have no ``=`` and are
not valued; a value of exactly ``.`` is dropped; an empty value is kept. One regular expression
finds every valued item in order, so keys and values come out of a single native scan per
record instead of a split followed by per-item lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valued item: start of text or ';', the key (no ';' or '='), '=', then a value that is not
# exactly '.', up to the next ';'.
_NOT_DOT = r"(?!\.(?:;|$))"
ITEM_PATTERN = r"(?:^|;)([^;=]*)=" + _NOT_DOT + r"([^;]*)"


def info_keys(info: Column) -> Column:
    """Keys of all valued items, in order (repeats kept)."""
    return F.regexp_extract_all(info, F.lit(ITEM_PATTERN), 1)


def info_values(info: Column) -> Column:
    """Values of all valued items, in the order of :func:`info_keys`."""
    return F.regexp_extract_all(info, F.lit(ITEM_PATTERN), 2)


def info_items(info: Column) -> Column:
    """All valued items in order as ``array<struct<key, value>>``."""
    return F.arrays_zip(info_keys(info).alias("key"), info_values(info).alias("value"))


def item_texts(info: Column, keys: Sequence[str]) -> Column:
    """The ``key=value`` texts of the valued items whose key is one of ``keys``, in order.

    Whole items are compared: a regular expression would try every character of INFO for each key.
    """
    names = sorted(set(keys))

    def chosen(item: Column) -> Column:
        return F.substring_index(item, "=", 1).isin(names) & item.contains("=") & ~item.isin([f"{name}=." for name in names])

    return F.filter(F.split(info, ";", -1), chosen)


def split_item_texts(texts: Column) -> tuple[Column, Column]:
    """Keys and values of ``key=value`` texts (split at the first ``=``)."""
    keys = F.transform(texts, lambda x: F.substring_index(x, "=", 1))
    values = F.transform(texts, lambda x: x.substr(F.instr(x, "=") + 1, F.length(x)))
    return keys, values


def last_wins_map(keys: Column, values: Column, reversed_keys: Column | None = None, reversed_values: Column | None = None) -> Column:
    """``map<key, value>`` keeping the last value of each key.

    When the keys are already unique (the common case) the map is built directly. Otherwise the
    arrays are reversed, the first occurrence of each key is kept (``array_distinct``), and its
    value is looked up by position. The lookup runs in a lambda, and Spark evaluates expressions
    from outside a lambda again on every call, so for long arrays pass the reversed arrays as
    column references (see :func:`with_last_wins`).
    """
    rk = reversed_keys if reversed_keys is not None else F.reverse(keys)
    rv = reversed_values if reversed_values is not None else F.reverse(values)
    firsts = F.array_distinct(rk)
    deduplicated = F.map_from_arrays(
        firsts, F.transform(firsts, lambda k: F.element_at(rv, F.array_position(rk, k).cast("int")))
    )
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(unique, F.map_from_arrays(keys, values)).otherwise(deduplicated)


def with_last_wins(df: DataFrame, keys: Column, values: Column, out: str) -> DataFrame:
    """``df`` with column ``out``, the last-wins map of ``keys`` and ``values``.

    The key and value arrays and their reversals are computed once, in projections of their
    own, so the per-key lookup of :func:`last_wins_map` only reads columns.
    """
    staged = df.select("*", keys.alias("_lw_k"), values.alias("_lw_v"))
    staged = staged.select("*", F.reverse("_lw_k").alias("_lw_rk"), F.reverse("_lw_v").alias("_lw_rv"))
    built = last_wins_map(F.col("_lw_k"), F.col("_lw_v"), F.col("_lw_rk"), F.col("_lw_rv"))
    return staged.withColumn(out, built).drop("_lw_k", "_lw_v", "_lw_rk", "_lw_rv")
