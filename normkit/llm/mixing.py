"""Mixing sources to target weights by the cube method of balanced sampling.

Each source gets a target size; its rate is the target over its own size. A document is taken whole
as often as the rate's integer part says, and once more with the rate's fraction as probability. The
cube method settles those fractions: among three documents it moves the probabilities along the null
space of the two constraints (number of documents, number of tokens) until one of them reaches 0 or
1, and goes on with the next document. Totals stay exactly balanced while it moves. Every block of a
source ends with at most two open documents; these form the blocks of the next level, until two are
left in a source, and they land on the side that comes nearest to the target.

Moves use random numbers seeded by source and block over documents in a fixed order, so reruns agree.

Defined results: documents of size 0 are never taken; rows that share id and source share a decision;
a null source is a source; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normkit.llm.stored import stored

#: Documents that one task settles at once.
BLOCK_ROWS = 5000
MAX_REPEATS = 3
_TARGETS = pa.schema({"source": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "n_docs": pa.int64()})


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_out(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Targets that share the total size by weight, none above ``most`` times its source's size."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[n] for n in open_)
        full = {n for n in open_ if weights[n] * unit >= most * sizes[n]}
        for n in full or open_:
            targets[n] = float(most * sizes[n]) if full else weights[n] * unit
        left -= sum(targets[n] for n in full)
        open_ = open_ - full if full else set()
    return targets


def source_targets(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """``source, source_size, target, n_docs``: one row for each source, which take ``weights`` in turn."""
    rows = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum("size"), F.count("*")).collect()
    rows.sort(key=lambda row: (row[0] is None, (row[0] or "").encode()))
    targets = share_out([row[1] for row in rows], [weights[n % len(weights)] for n in range(len(rows))])
    found = {"source": [row[0] for row in rows], "source_size": [row[1] for row in rows], "target": targets, "n_docs": [row[2] for row in rows]}
    # Spark reads an Arrow table by itself; a list of rows would start more Python workers on every executor.
    return docs.sparkSession.createDataFrame(pa.table(found, schema=_TARGETS))


def fly(chances: list[float], sizes: list[int], rng: random.Random) -> list[float]:
    """Move chances to 0 or 1 until at most two are left between; both totals keep their values."""
    chances, held = list(chances), []
    for new, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        held.append(new)
        while len(held) == 3:
            a, b, c = (sizes[n] for n in held)
            move = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
            up = min((1 - chances[n] if m > 0 else chances[n]) / abs(m) for n, m in zip(held, move, strict=True) if m)
            down = min((chances[n] if m > 0 else 1 - chances[n]) / abs(m) for n, m in zip(held, move, strict=True) if m)
            step = up if rng.random() * (up + down) < down else -down
            for n, m in zip(held, move, strict=True):
                at = chances[n] + step * m
                chances[n] = 0.0 if at < 1e-9 else 1.0 if at > 1 - 1e-9 else at
            held = [n for n in held if 0 < chances[n] < 1]
    return chances


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Settle the few chances left so that the token total changes least."""
    left = [n for n, chance in enumerate(chances) if 0 < chance < 1]
    ends = itertools.product((0.0, 1.0), repeat=len(left))
    best = min(ends, key=lambda end: abs(sum((e - chances[n]) * sizes[n] for e, n in zip(end, left, strict=True))))
    for end, n in zip(best, left, strict=True):
        chances[n] = end
    return chances


def _settled(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "id"], ascending=[False, True])  # small ones stay open to the end
    sizes = rows["size"].tolist()
    chances = fly(rows["chance"].tolist(), sizes, random.Random(repr([str(part) for part in key])))
    return rows.assign(chance=land(chances, sizes) if rows["last"].iloc[0] else chances)


def balanced_copies(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``id, source, copies``: how often each document of ``docs`` (with its ``size``) is taken."""
    units = docs.groupBy(F.col(id_col).alias("id"), F.col(source_col).alias("source")).agg(F.sum("size").alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("_source"), rate.alias("rate"), "n_docs")
    open_ = units.join(rates, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "source", "size", "n_docs",
        F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("chance"),
    )
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    per_block, decided = BLOCK_ROWS, None
    while True:
        blocks = F.ceil(F.col("n_docs") / per_block)
        dealt = open_.withColumn("last", blocks == 1).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        level = stored(dealt.groupBy("source", "block").applyInPandas(_settled, dealt.schema), "mix-level")
        closed = level.filter("chance IN (0, 1)")
        decided = closed if decided is None else decided.unionAll(closed)
        if per_block >= most:
            break
        open_, per_block = level.filter("chance NOT IN (0, 1)").drop("last", "block"), per_block * BLOCK_ROWS // 4
    return decided.select("id", "source", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents that have a ``size``.

    ``docs`` may hold any other columns; only ids, sources and sizes take part in the search.
    """
    targets = source_targets(docs, weights, source_col)
    copies = balanced_copies(docs, targets, id_col, source_col)
    sums = targets.select(F.col("source").alias("_s"), "source_size", "target")
    decided = copies.join(sums, F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), "source_size", "target", "copies"
    )
    kept = docs.drop("source_size", "target", "copies")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source"))
    return kept.join(decided, same).drop("_id", "_source")
