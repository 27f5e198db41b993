"""Where jobs put the datasets they write when the caller names no path.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor and the driver can reach it), in a new
sub-folder per run, never on a machine-local disk.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_FOLDER = "actimetry-output"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error without one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, for one output of one run."""
    return posixpath.join(shared_root(spark), OUTPUT_FOLDER, f"{name}-{uuid.uuid4().hex}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` stored in the shared folder, so that repeated steps keep a short plan and survive lost executors."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()
