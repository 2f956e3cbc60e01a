"""Session-level helpers: where jobs keep intermediate and output data."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkAttributeError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the directory set on the context).
    Jobs never fall back to a machine-local folder: without a setting they fail.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except PySparkAttributeError:  # a Spark Connect client has no context
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the configured shared folder. A folder
    that can't be used is an error."""
    root = checkpoint_root(spark)
    try:
        context = spark.sparkContext
    except PySparkAttributeError:  # a Spark Connect client; its server has the setting
        return root
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry-runs/{job}/{uuid.uuid4().hex}"
