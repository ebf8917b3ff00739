"""Folders for what jobs write: table versions, change batches, checkpoints, exports.

Everything goes under the folder the cluster shares for checkpoints, read from
the session (``spark.checkpoint.dir``, or the context's checkpoint folder).
Only a local-mode session, where driver and executors share one machine, gets
a fresh temporary folder when neither is set; on a cluster the setting is
required.  Each job takes a fresh sub-folder, so reruns never overwrite one
another's output and no job has to delete anything it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillfeed-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared root."""
    return f"{shared_root(spark)}/tillfeed/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root, so ``checkpoint()`` can cut lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tillfeed/rdd-checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut.

    An eager checkpoint evaluates its input twice (once to run, once to
    write) unless the input is cached, so it is cached only for the duration
    of the checkpoint.  The result keeps the input's partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
