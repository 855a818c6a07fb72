"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

A first search finds each anchor's best rows of its own label, its positives. A second one finds, for
every positive, the best rows of other labels whose scores lie in a window below the positive's.

Both run over multiway hyperplane trees (:mod:`normkit.llm.hyperplane_tree`). The top level is shared: its
split points come from a sample of ``SAMPLE_ROWS`` rows, all rows are dealt to the nearest one, and the
ranges of distances are taken over all rows. An anchor is sent only to the cells that its windows reach;
the sample's own rows narrow the windows first. A task searches one block of a cell for one block of the
anchors sent there, so neither large cells nor popular ones gather in one task.

Defined results: rows without id or label, or whose vector is null, holds a null, or a component beyond
``MOST``, take no part; of rows that share an id, the first by label and vector counts; shorter vectors
continue with zeros; ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normkit.llm import hyperplane_tree as tree
from normkit.llm.stored import stored

SAMPLE_ROWS = 5000
#: Rows in a cell of the top level, if rows were spread evenly, and the most cells there are.
CELL_ROWS = 10_000
MOST_CELLS = 64
BLOCK_ROWS = 20_000
BLOCK_ANCHORS = 4000
#: Largest component whose products add up exactly.
MOST = 1 << 22


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


class Cells:
    """The top level of the tree: split points, and their distances to the rows of each cell."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        count, self.longest = rows.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0))).first()
        self.sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        known = tree.lift(_matrix(self.sample["vector"].combine_chunks()), self.longest) if count else np.zeros((0, 1))
        wanted = min(MOST_CELLS, count // CELL_ROWS + 1)
        self.points = known[tree.split_points(known, wanted)] if count else known
        self.rows = stored(self._dealt(), "vector-cells")
        size, parts = len(self.points), []
        each = self.rows.groupBy("cell").agg(
            F.count("*").alias("n"), *(f(F.get("apart", n)).alias(f"{f.__name__}{n}") for n in range(size) for f in (F.min, F.max))
        )
        self.near, self.far, self.blocks = np.full((size, size), np.inf), np.full((size, size), -np.inf), {}
        for cell, n, *ranges in each.collect():  # one row for each of at most MOST_CELLS cells
            self.near[cell], self.far[cell] = ranges[::2], ranges[1::2]
            self.blocks[cell] = -(-n // BLOCK_ROWS)

    def _dealt(self) -> DataFrame:
        points, longest = self.points, self.longest

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    apart = tree.distances(tree.lift(_matrix(batch.column("vector")), longest), points)
                    columns = [*batch.columns, pa.array(apart.argmin(axis=1), pa.int32()), pa.array(list(apart), pa.list_(pa.float64()))]
                    yield pa.record_batch(columns, ["id", "label", "vector", "cell", "apart"])

        return self.rows.select("id", "label", "vector").mapInArrow(
            dealt, f"id bigint, label {self.rows.schema['label'].dataType.simpleString()}, vector array<double>, cell int, apart array<double>"
        )


def _queries(batch: pa.RecordBatch | pd.DataFrame, longest: float, k: int, same: bool) -> tree.Queries:
    lows, highs, vectors = (np.stack(list(batch[name])) for name in ("lows", "highs", "vector"))
    return tree.Queries(batch["id"].to_numpy(), batch["label"].to_numpy(), vectors, lows, highs, longest, k, same)


def search(cells: Cells, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """``query, window, found, score``: the ``k`` best rows in each window of each query.

    ``queries`` has ``id, label, vector, lows, highs``. Rows of the query's label are searched, or with
    ``same`` false those of all others.
    """
    points, near, far, longest = cells.points, cells.near, cells.far, cells.longest
    shared = queries.sparkSession.sparkContext.broadcast(cells.sample.to_pandas())
    label = queries.schema["label"].dataType.simpleString()
    layout = f"id bigint, label {label}, vector array<double>, lows array<double>, highs array<double>"

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch[start : start + 1000]
                asked = _queries(part, longest, k, same)
                tree.search(asked, known["id"].to_numpy(), known["label"].to_numpy(), np.stack(list(known["vector"])))
                part = part.assign(lows=list(asked.lows))
                own, to_split = np.arange(len(part)), tree.distances(asked.points, points)
                for cell in range(len(points)):
                    yield part[asked.reach(own, to_split, near[cell], far[cell])].assign(cell=cell)

    def searched(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({name: [] for name in ("query", "window", "found", "score")}, dtype="int64")
        found = _queries(asked, longest, k, same)
        tree.search(found, rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(list(rows["vector"])))
        return pd.DataFrame(found.results())

    sent = stored(queries.mapInPandas(routed, f"{layout}, cell int"), "routed-queries")
    groups = {cell: -(-n // BLOCK_ANCHORS) for cell, n in sent.groupBy("cell").count().collect()}

    def number(counts: dict[int, int]) -> Column:
        return F.get(F.array(*(F.lit(counts.get(cell, 0)) for cell in range(len(points) or 1))), F.col("cell"))

    def others(counts: dict[int, int]) -> Column:
        return F.explode(F.filter(F.sequence(F.lit(0), number(counts)), lambda n: n < number(counts)))

    def own(counts: dict[int, int]) -> Column:
        return F.pmod(F.xxhash64("id"), number(counts)).cast("int")  # both sides must hash alike

    rows = cells.rows.filter(number(groups) > 0).select("id", "label", "vector", "cell", own(cells.blocks).alias("block"), others(groups).alias("group"))
    asked = sent.select("id", "label", "vector", "lows", "highs", "cell", own(groups).alias("group"), others(cells.blocks).alias("block"))
    task = ["cell", "block", "group"]
    found = rows.groupBy(*task).cogroup(asked.groupBy(*task)).applyInPandas(searched, "query bigint, window int, found bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= MOST))
    rows = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id, label, vector`` with whole numbers as components; ``anchors`` says which ids are
    anchors. A negative scores ``least`` to ``most`` percent of its positive.
    """
    rows = _usable(vectors.select("id", "label", F.col("vector").cast("array<double>").alias("vector")))
    cells = Cells(stored(rows, "vectors"))
    asked = cells.rows.filter(anchors).select("id", "label", "vector")
    everything = {"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))}
    best = stored(search(cells, asked.withColumns(everything), positives, same=True), "positives")
    windows = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "found", "score"))).alias("found"))
    # Unused windows are empty, so that all queries have the same number of them.
    share = "cast({}(cast(get(found, {}).score as decimal(20,0)) * {} / 100) as double)"
    lows = [F.coalesce(F.expr(share.format("ceil", n, least)), F.lit(1.0)) for n in range(positives)]
    highs = [F.coalesce(F.expr(share.format("floor", n, most)), F.lit(0.0)) for n in range(positives)]
    below = asked.join(windows, F.col("id") == F.col("query")).withColumns({"lows": F.array(*lows), "highs": F.array(*highs)})
    found = search(cells, below.select("id", "label", "vector", "lows", "highs"), negatives, same=False)
    pairs = best.select("query", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
