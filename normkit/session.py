"""Session helpers: reliable scratch space for checkpoints and staged output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used for checkpoints, read from the session.

    On a cluster this must be ``spark.checkpoint.dir`` (a folder every executor can reach).
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; dense keys and restartable "
                "writes checkpoint their inputs there"
            )
        configured = tempfile.mkdtemp(prefix="normkit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder (nothing is created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/normkit-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
