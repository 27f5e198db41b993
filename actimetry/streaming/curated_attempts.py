"""The curated table of exam attempts, kept up to date while messages arrive.

It equals what :func:`actimetry.plans.assessments.curate_attempts` makes of all
messages so far: one row for each attempt, from its earliest copy, however late
that copy came.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from actimetry.plans.assessments import CURATED_COLUMNS, attempt_deliveries, merge_deliveries, unusable_messages
from actimetry.streaming.batches import BATCH_COLUMN, write_batch
from actimetry.streaming.versions import VersionedTable, merge_batch

ATTEMPTS = (
    "user_exam_id string, base_exam_id string, exam_name string, started_at timestamp, created_at timestamp, "
    "arrived_at timestamp, partition int, offset long, max_attempts int, certification boolean, delivery_count long"
)
SET_ASIDE = "partition int, offset long, value binary"


def start_curated_attempts(
    log: DataFrame, path: str, checkpoint: str, buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Keep the attempts under ``path`` up to date with the streaming envelope ``log``.

    Attempts are dealt to ``buckets`` by their id; a micro-batch rewrites the
    buckets of the attempts in it. Messages that are no attempt are stored
    beside them, once each. A stopped query resumes from ``checkpoint``.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(unusable_messages(batch), batch_id, posixpath.join(path, "set_aside"))
        table = VersionedTable(batch.sparkSession, posixpath.join(path, "attempts"), ATTEMPTS)
        merge_batch(table, attempt_deliveries(batch), batch_id, "user_exam_id", merge_deliveries, buckets)

    writer = log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_curated_attempts(spark: SparkSession, path: str) -> DataFrame:
    """The attempts as they are now, one row for each."""
    return VersionedTable(spark, posixpath.join(path, "attempts"), ATTEMPTS).read().select(*CURATED_COLUMNS)


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """The messages that are no attempt: ``partition``, ``offset`` and unchanged ``value``."""
    stored = spark.read.schema(f"{SET_ASIDE}, {BATCH_COLUMN} long").parquet(posixpath.join(path, "set_aside"))
    return stored.drop(BATCH_COLUMN)
