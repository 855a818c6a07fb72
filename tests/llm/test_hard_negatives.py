"""Hard negatives against comparing every anchor with every row. All vectors are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from normkit.llm import hard_negatives, hyperplane_tree, queries


def mine_plainly(rows, is_anchor, positives=5, negatives=3, least=50, most=95):
    rows = sorted(rows)
    vectors = np.array([row[2] for row in rows], np.int64).reshape(len(rows), -1)
    found = set()
    for at, (anchor, label, _) in enumerate(rows):
        if is_anchor(anchor):
            ranked = sorted((-int(score), row[0], row[1]) for score, row in zip(vectors @ vectors[at], rows, strict=True) if row[0] != anchor)
            own = [(-score, one) for score, one, other in ranked if other == label][:positives]
            for high, positive in own:
                below = [(-s, one) for s, one, other in ranked if other != label and least * high <= -100 * s <= most * high]
                found |= {(anchor, positive, n, one, high, low) for n, (low, one) in enumerate(below[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [0, 1, 30])
def test_small_blocks(spark, monkeypatch, spread):
    for name, value in {"CELL_ROWS": 150, "BLOCK_ROWS": 90, "BLOCK_ANCHORS": 20, "SAMPLE_ROWS": 100}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    monkeypatch.setattr(hyperplane_tree, "LEAF_ROWS", 16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that groups really lie apart
    rng = np.random.default_rng(spread)
    centres = rng.integers(-40, 40, (12, 6))
    rows = [(n, int(rng.integers(4)), (centres[n % 12] + rng.integers(-spread, spread + 1, 6)).tolist()) for n in range(700)]
    rows += [(n, 1, centres[0].tolist()) for n in range(1000, 1300)]
    odd = [(None, 1, [1] * 6), (2000, None, [1] * 6), (2001, 1, None), (2002, 1, [1, None, 1, 1, 1, 1]), (2003, 1, [1 << 40] * 6), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<bigint>").withColumn("cell", F.lit("own"))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and found
    assert set(map(tuple, found)) == mine_plainly(rows, lambda one: one % 10 == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).count() == 0
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = []
    for one, vector, label in spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect():
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            rows.append((one, (label + 1) % 10 if one % 7 == 0 else label, [int(np.floor(x * 256)) for x in vector]))
    found = queries.mine_hard_negatives(spark, data_dir).collect()
    assert found and set(map(tuple, found)) == mine_plainly(rows, lambda one: one % 50 == 0)
