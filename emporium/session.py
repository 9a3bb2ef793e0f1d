"""Where a job keeps its working files.

Jobs write checkpoints and published table sets under the shared folder the
cluster names in `spark.checkpoint.dir`.  Only a local session without that
setting (a developer machine or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="emporium-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder for a job's published tables."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "emporium", *parts])
