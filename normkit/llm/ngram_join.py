"""Exact Jaccard join on word n-gram sets with prefix trees.

Two documents link when their sets of distinct word n-grams have a Jaccard similarity of at least
``percent``. The search is exact (but for 64-bit hash collisions) and runs in four steps:

1. Each document becomes a set of hashes. Equal sets collapse to one class, named by its lowest id.
2. In hash order, linked sets must share a known number of n-grams near their starts, so only the
   starts are shuffled. A set whose start holds too few n-grams known from other sets has no links and
   is done. Of what remains, the most frequent n-grams are not needed to find a partner; sets that meet
   in one of the others, directly or by steps, are a group. Passages that many documents repeat thus
   don't join documents that are otherwise unlike.
3. Each group's sets are stored in a prefix tree, frequent n-grams first. A probe walks down the tree
   and counts a shared start once for all sets below; it leaves a subtree when the n-grams that remain
   cannot reach the required overlap. Sets already connected are not compared again. Large groups are
   cut into blocks and every pair of blocks is a task, so a task's memory is bounded.
4. The links found form a forest with the same connected components as all links.

Defined results: a text with fewer words than ``n`` has its whole word sequence as its one n-gram; a
null text, or one without words, has an empty set and links with nothing; repeated rows link; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from normkit.llm.components import connected_components
from normkit.llm.stored import stored

#: Share of a set's n-grams, in percent, that its start holds beyond those that a partner may lack.
EXTRA = 15
#: N-grams in a block of a group.
BLOCK_NGRAMS = 2_000_000
SIFT_BITS = 1 << 24
_MEMO_WORDS = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def ngram_set(text: str | None, n: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = len(words) - n + 1
    found = each[:last].copy()
    for shift in range(1, n):
        found = found * _MIX + each[shift : shift + last]
    found ^= found >> np.uint64(29)
    found *= _MIX
    return np.unique(found ^ (found >> np.uint64(32)))


def _set_id(ngrams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """``doc, n_ngrams, set_id`` of each document."""

    @F.arrow_udf("n_ngrams bigint, set_id bigint")
    def described(texts: pa.Array) -> pa.Array:
        hashes = _WordHashes()
        sets = [ngram_set(text.as_py(), n, hashes) for text in texts]
        columns = [[len(one) for one in sets], [_set_id(one) for one in sets]]
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["n_ngrams", "set_id"])

    return docs.select("doc", described("text").alias("found")).select("doc", "found.*")


def _starts(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``ngram, set_id``: the start of each set in hash order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            parts, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch.column("text"):
                ngrams = ngram_set(text.as_py(), n, hashes)
                start = (100 - percent) * len(ngrams) // 100 + -(-EXTRA * len(ngrams) // 100)
                parts.append(ngrams[:start])
                ids.append(np.full(len(parts[-1]), _set_id(ngrams), np.int64))
            yield pa.record_batch([pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.concatenate(ids))], ["ngram", "set_id"])

    return docs.select("text").mapInArrow(cut, "ngram bigint, set_id bigint")


def _meetings(docs: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges ``a, b`` between set ids; sets that link are connected by them."""
    same = Window.partitionBy("ngram")
    known = _starts(docs, n, percent).select(
        "ngram", "set_id", F.count("*").over(same).alias("seen"), F.min("set_id").over(same).alias("low"),
        F.max("set_id").over(same).alias("high"),
    )
    known = known.filter("low <> high").select("ngram", "set_id", "seen").distinct()
    # A partner has at least percent of this set's size, and its start that much extra to share.
    least = F.ceil(F.ceil(F.col("n_ngrams") * percent / 100) * EXTRA / 100)
    ranked = known.join(classes.select("set_id", least.alias("least")), "set_id").select(
        "ngram", "set_id", "least", F.count("*").over(Window.partitionBy("set_id")).alias("shared"),
        F.row_number().over(Window.partitionBy("set_id").orderBy("seen", "ngram")).alias("place"),
    )
    needed = ranked.filter("place <= shared - least + 1").select("ngram", "set_id", F.min("set_id").over(same).alias("low"))
    return needed.filter("set_id <> low").select(F.col("set_id").alias("a"), F.col("low").alias("b")).distinct()


class _Node:
    __slots__ = ("below", "children", "high", "low", "members", "run")

    def __init__(self, run, members, below, low, high):
        self.run, self.members, self.below, self.low, self.high, self.children = run, members, below, low, high, []


def _tree(sets: list[np.ndarray], sizes: list[int]) -> _Node:
    """Prefix tree whose nodes hold runs of n-grams; ``below``: the most n-grams under a node."""
    order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
    root, open_ = _Node(sets[0][:0], [], 0, 0, 0), []
    open_.append((root, order, 0))
    while open_:
        node, members, depth = open_.pop()
        first, last = sets[members[0]][depth:], sets[members[-1]][depth:]
        least = min(len(first), len(last))
        differ = np.flatnonzero(first[:least] != last[:least])
        shared = int(differ[0]) if len(differ) else least
        node.run, depth = first[:shared], depth + shared
        node.low, node.high = min(sizes[k] for k in members), max(sizes[k] for k in members)
        node.below = max(len(sets[k]) for k in members) - depth
        node.members = [k for k in members if len(sets[k]) == depth]
        start = len(node.members)  # shorter sets sort first
        for end in range(start + 1, len(members) + 1):
            if end == len(members) or sets[members[end]][depth] != sets[members[start]][depth]:
                child = _Node(None, [], 0, 0, 0)
                node.children.append(child)
                open_.append((child, members[start:end], depth))
                start = end
    return root


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that link; together they connect all sets that any links connect."""
    sizes = [len(one) for one in sets]
    _, ranks, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(seen), np.int64)
    place[np.argsort(-seen, kind="stable")] = np.arange(len(seen))
    shared, ends = int((seen > 1).sum()), np.cumsum(sizes)
    ranked = [np.sort(part) for part in np.split(place[ranks], ends[:-1])]
    ranked = [part[: np.searchsorted(part, shared)] for part in ranked]  # n-grams of one set overlap with none
    root, links = _tree(ranked, sizes), []
    parent, weight = list(range(len(sets))), [1] * len(sets)

    def find(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    def probe(k: int) -> None:
        own, size, held = ranked[k], sizes[k], np.zeros(shared, bool)
        held[own] = True
        open_ = [(root, 0)]
        while open_:
            node, overlap = open_.pop()
            if 100 * node.high < percent * size or percent * node.low > 100 * size:
                continue
            if not node.children and all(find(other) == find(k) for other in node.members):
                continue
            left = len(own)
            if len(node.run):
                overlap += int(np.count_nonzero(held[node.run]))
                left -= int(np.searchsorted(own, node.run[-1], "right"))
            if (100 + percent) * (overlap + min(left, node.below)) < percent * (size + node.low):
                continue
            for other in node.members:
                a, b = find(k), find(other)
                if a != b and (100 + percent) * overlap >= percent * (size + sizes[other]):
                    links.append((k, other))
                    parent[b] = a
                    weight[a] += weight[b]
            open_.extend((child, overlap) for child in node.children)

    waiting, skipped, main = list(range(len(sets))), [], None
    while waiting:  # a link to the largest component is found from its other end
        k = waiting.pop()
        if main is not None and find(k) == find(main):
            skipped.append(k)
            continue
        probe(k)
        if main is None or weight[find(k)] > weight[find(main)]:
            main, waiting, skipped = k, waiting + skipped, []
    return links


def _blocks(members: DataFrame) -> DataFrame:
    """Deal groups to tasks: ``part`` names a task, which joins one or two blocks of a group."""
    sums = members.groupBy("component").agg(F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS).alias("n_blocks"))
    dealt = members.join(sums, "component").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("n_blocks")))
    others = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return dealt.select("doc", "component", "block", "n_blocks", others.alias("other")).select(
        "doc", "component",
        F.when(F.col("n_blocks") > 1, F.concat_ws("-", F.least("block", "other"), F.greatest("block", "other"))).alias("pair"),
    )


def _sift(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts whose id may be among ``wanted``, by a bitmap of at most SIFT_BITS that is broadcast.

    It keeps most texts that no group needs out of the shuffle of the exact join that follows.
    """
    spot = F.pmod(F.xxhash64("doc"), F.lit(SIFT_BITS)) + 1
    part, bit = F.bitmap_bucket_number(spot).alias("part"), F.bitmap_bit_position(spot).alias("bit")
    bits = wanted.select(part, bit).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.expr("cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    found = texts.select("*", part, bit).join(F.broadcast(bits), "part")
    return found.filter(F.expr("power(2, bit % 8)").cast("int").bitwiseAND(byte) != 0).select(*texts.columns)


def _link_groups(texts: DataFrame, n: int, percent: int, tasks: Column) -> DataFrame:
    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, found = _WordHashes(), []
        for _, group in rows.groupby(["component", "pair"], dropna=False):
            ids = group["doc"].tolist()
            if len(ids) > 1:
                sets = [ngram_set(text, n, hashes) for text in group["text"]]
                found += [(ids[a], ids[b]) for a, b in link_sets(sets, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return texts.groupBy(tasks.alias("task")).applyInPandas(linked, "a bigint, b bigint")


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """``doc, n_ngrams, component``: one row per row of ``docs``; ids are integers."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    known = stored(_describe(texts, n), "ngram-sets")
    classes = known.filter("n_ngrams > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.max("n_ngrams").alias("n_ngrams"))
    near = stored(_meetings(texts, classes, n, percent), "meetings")
    groups = connected_components(near).withColumnRenamed("node", "set_id")
    dealt = stored(_blocks(stored(classes.join(groups, "set_id").drop("set_id"), "groups")), "blocks")
    tasks = max(1, dealt.count() // 500)
    task = F.when(F.col("pair").isNull(), F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string")).otherwise(
        F.concat_ws("/", "component", "pair")
    )
    links = stored(_link_groups(dealt.join(_sift(texts, dealt), "doc"), n, percent, task), "ngram-links")
    joined = connected_components(links).withColumnRenamed("node", "lowest")
    named = known.join(classes.select("set_id", F.col("doc").alias("lowest")), "set_id", "left").join(joined, "lowest", "left")
    return named.select("doc", "n_ngrams", F.coalesce("component", "lowest", "doc").alias("component"))
