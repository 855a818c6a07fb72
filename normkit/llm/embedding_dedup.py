"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns every vector into a balanced binary code. The code is
cut into chunks, one hash table for each. A vector enters the bucket of its chunk and those with one of
its set bits cleared, so two vectors of one label meet where each has at most one bit that the other
lacks: in the bucket of the bits they share. There the original vectors are compared by cosine in double
precision, and a pair counts in the first table where it meets. The sample also tells how many tables
are needed to find the pairs that lie just at the threshold: vectors with a strong common mean need more.

Equal vectors are one class with a number of copies, and a bucket beyond ``BUCKET_ROWS`` is cut into
blocks whose pairs are tasks of their own, so nothing is capped. Each vector length has codes of its own.

Defined results: vectors that are null, zero, or that hold null or non-finite components link with
nothing, nor do vectors without a label; vectors of different lengths never link; repeated vectors link;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normkit.llm.components import connected_components
from normkit.llm.stored import stored

#: Vectors that the rotation is learned on.
SAMPLE_ROWS = 10_000
#: Tables at most, and the share of pairs at the threshold that they should find in the sample.
TABLES = 8
RECALL = 0.995
BITS = 64
BUCKET_ROWS = 1000


def learn_codes(sample: np.ndarray, bits: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal axes, rotated to lie near corners."""
    if len(sample) < 2:
        width = sample.shape[1]
        return np.zeros(width), np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0][:, :bits]
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(np.cov(sample - centre, rowvar=False))[0][:, :bits]
    flat = (sample - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    return centre, axes @ rotation


def _chunks(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The codes' chunks as numbers, one column for each table."""
    bits = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - centre) @ projection > 0
    return np.stack([part @ (1 << np.arange(part.shape[1])) for part in np.array_split(bits, TABLES, axis=1)], axis=1)


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each chunk has at most one bit that the other lacks."""
    only_a, only_b = a & ~b, b & ~a
    return ((only_a & (only_a - 1)) == 0) & ((only_b & (only_b - 1)) == 0)


def tables_needed(sample: np.ndarray, centre: np.ndarray, projection: np.ndarray, threshold: float) -> int:
    """Tables that find partners made at the threshold, off by the direction between two other vectors."""
    if len(sample) < 100:
        return TABLES
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    off = np.roll(unit, 1, axis=0) - np.roll(unit, 2, axis=0)
    off -= (off * unit).sum(axis=1, keepdims=True) * unit
    size = np.linalg.norm(off, axis=1, keepdims=True)
    partners = threshold * unit + np.sqrt(1 - threshold**2) * off / np.where(size > 0, size, 1)
    met = _meet(_chunks(unit, centre, projection), _chunks(partners, centre, projection))
    found = np.logical_or.accumulate(met, axis=1).mean(axis=0)
    return min(TABLES, int((found < RECALL).sum()) + 1)


def _linked(threshold: float):
    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, _, at, chunk, pair), bucket in rows.groupby(["label", "width", "at", "chunk", "pair"], dropna=False):
            if len(bucket) < 2:
                continue
            ids, copies, blocks = (bucket[name].to_numpy() for name in ("vec", "copies", "block"))
            vectors, chunks = np.stack(bucket["embedding"]).astype(np.float64), np.stack(bucket["chunks"])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
            fresh = (chunks[a, at] & chunks[b, at]) == chunk
            for earlier in range(at):
                fresh &= ~_meet(chunks[a, earlier], chunks[b, earlier])
            if pair is not None and len(set(pair.split("-"))) == 2:
                fresh &= blocks[a] != blocks[b]
            a, b = a[fresh], b[fresh]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            lowest = np.arange(len(ids))
            np.minimum.at(lowest, b, a)  # every linked vector names one earlier partner at most
            own = links > 0
            found.append(pd.DataFrame({"vec": ids[own], "links": links[own].astype(np.int64), "other": ids[lowest[own]]}))
            rest = lowest[b] != a
            found.append(pd.DataFrame({"vec": ids[b[rest]], "links": 0, "other": ids[a[rest]]})[_joins(lowest, a[rest], b[rest])])
        return pd.concat(found) if found else pd.DataFrame({"vec": [], "links": [], "other": []}, dtype="int64")

    return linked


def _joins(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the links join components that those before them leave apart."""
    while (up := parent[parent]).tolist() != parent.tolist():
        parent = up
    parent, keep = parent.tolist(), np.zeros(len(a), bool)

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    apart = np.flatnonzero(np.asarray(parent)[a] != np.asarray(parent)[b]) if len(a) else []
    for n in apart:
        x, y = root(int(a[n])), root(int(b[n]))
        if x != y:
            parent[max(x, y)], keep[n] = min(x, y), True
    return keep


def link_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (vec_id, embedding, label)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "label", "embedding").filter(sound & F.col("label").isNotNull())
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]

    def model(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        centre, projection = learn_codes(sample, min(BITS, sample.shape[1]))
        return centre, projection, tables_needed(sample, centre, projection, threshold)

    models = {width: model(np.stack(same).astype(np.float64)) for width, same in drawn.groupby(drawn.map(len))}

    @F.arrow_udf("array<int>")
    def chunks_of(rows: pa.Array) -> pa.Array:
        widths, found = rows.value_lengths().to_numpy(), np.empty(len(rows), object)
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            each = rows.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            centre, projection, tables = models.get(width) or model(np.empty((0, width)))
            for n, chunks in zip(own, _chunks(each, centre, projection)[:, :tables].astype(np.int32), strict=True):
                found[n] = chunks
        return pa.array(list(found), pa.list_(pa.int32()))

    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
    coded = stored(classes.withColumns({"chunks": chunks_of("embedding"), "width": F.size("embedding")}), "vector-codes")
    classed = usable.join(coded.select("label", "embedding", "vec", "copies"), ["label", "embedding"])
    met = coded.select("*", F.posexplode("chunks").alias("at", "own"))
    cleared = f"filter(transform(array(0, {', '.join(str(1 << n) for n in range(BITS // TABLES))}), b -> IF(own & b = b, own - b, NULL)), c -> c IS NOT NULL)"
    met = met.withColumn("chunk", F.explode(F.expr(cleared))).drop("own")
    bucket = ["label", "width", "at", "chunk"]
    sizes = met.groupBy(*bucket).agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("n_blocks"), F.count("*").alias("rows"))
    dealt = met.join(sizes.filter("rows > 1"), bucket).withColumn("block", F.pmod(F.xxhash64("vec"), F.col("n_blocks")))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).withColumn(
        "pair", F.concat_ws("-", F.least("block", "with"), F.greatest("block", "with"))
    )
    task = F.pmod(F.xxhash64(*bucket, "pair"), F.lit(max(1, coded.count() * TABLES // (4 * BUCKET_ROWS))))
    found = stored(
        dealt.drop("with", "n_blocks", "rows").groupBy(task.alias("task")).applyInPandas(_linked(threshold), "vec bigint, links bigint, other bigint"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("vec").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    known = classed.select("vec_id", "vec", "copies").join(links, "vec", "left").join(groups.withColumnRenamed("node", "vec"), "vec", "left")
    known = known.select(
        F.col("vec_id").alias("_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
    )
    joined = vectors.select("vec_id").join(known, F.col("vec_id") == F.col("_id"), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
