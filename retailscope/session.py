"""Session helpers: the shared scratch folder used for checkpoints and job outputs.

Jobs that must cut lineage (distributed ranking, iterative clustering, streaming
state) write into the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder must be shared storage; only a local-mode session without the
setting falls back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="retailscope-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    Used where two passes must see exactly the same rows in the same partitions
    (sampled range partitioning), and to keep iterative plans short.
    """
    checkpoint_root(df.sparkSession)
    # Keep the computed rows while the checkpoint files are written, so the
    # write does not recompute the plan; drop them once the files exist.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
