"""Connected components by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normkit.llm.stored import stored


def _pairs(edges: DataFrame) -> DataFrame:
    """Each edge once, from its higher node to its lower one."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (``a, b``); a component is named by its lowest node.

    Each round hangs the higher neighbours of a node on its lowest one, then does the same with the
    lower ones, until the edges are stars. Rounds are stored, so no lineage grows and no node's
    neighbours are gathered in one place. Edges with a null end and loops are left out.
    """
    links, before = stored(_pairs(edges), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _pairs(both.join(lowest, "a").filter("b > a").select("b", F.col("low").alias("a")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_pairs(small.unionAll(lowest.select("a", F.col("low").alias("b")))), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
