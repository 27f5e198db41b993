"""Land exam attempts incrementally from the exam topic.

The same parse as the batch analyses (:func:`actimetry.plans.assessments.parse_attempts`)
runs on each micro-batch of the streaming topic, and the attempts are
appended to one Parquet dataset with their ``partition`` and ``offset``.
Each micro-batch is written with :func:`actimetry.streaming.batches.write_batch`,
so a batch replayed after a crash replaces its own files and a restart from
the checkpoint neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from actimetry.functions.jsonfns import parse_json_objects
from actimetry.schemas import ATTEMPT, ENVELOPE
from actimetry.streaming.batches import write_batch


def start_attempt_ingest(log: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start landing the parsed attempts of the streaming envelope ``log`` at ``path``."""
    attempts = parse_json_objects(log, ATTEMPT, keep=("partition", "offset"))
    writer = attempts.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, path)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed_attempts(spark: SparkSession, path: str) -> DataFrame:
    """The landed attempts, one row per message, without the batch column; none if no message was an attempt."""
    envelope = [field for field in ENVELOPE if field.name in ("partition", "offset")]
    return spark.read.schema(T.StructType([*envelope, *ATTEMPT.fields])).parquet(path)
