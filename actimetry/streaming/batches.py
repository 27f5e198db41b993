"""Idempotent writes of micro-batches.

A micro-batch writes the partitions named after its batch id, with dynamic
partition overwrite. If Spark replays a batch after a failure (same id, same
offsets, as recorded in the checkpoint), the replay replaces the files of
the first attempt instead of adding to them, so the output holds every
message exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``batch`` under ``path`` in partitions ``partition_by`` + ``batch_id``."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )
