"""Land enriched game events incrementally from the events topic.

The topic is read as a stream from the earliest offset (Kafka, or new files
of an envelope Parquet archive). Every micro-batch is parsed and enriched
once, then appended to the all-events dataset and to the five type
datasets. Progress lives in the checkpoint folder, so a stopped job resumes
where it left off.

Exactly once: each micro-batch is written with
:func:`actimetry.streaming.batches.write_batch` (partitions named after the
batch id, dynamic overwrite), so a batch replayed after a crash replaces the
files of its first attempt and no message is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actimetry.plans.game_events import ENRICHED_COLUMNS, TYPE_DATASETS, parse_events
from actimetry.schemas import ENVELOPE
from actimetry.streaming.batches import write_batch

INGESTED_COLUMNS = ("partition", "offset", *ENRICHED_COLUMNS)
INGESTED_SCHEMA = "partition int, offset bigint, " + ", ".join(f"`{name}` string" for name in ENRICHED_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    parquet_folder: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming envelope of ``topic`` from the earliest offset.

    With ``bootstrap_servers`` the stream reads Kafka; with ``parquet_folder``
    it reads envelope Parquet files as they appear in that folder.
    """
    if (bootstrap_servers is None) == (parquet_folder is None):
        raise ValueError("give exactly one of bootstrap_servers and parquet_folder")
    if bootstrap_servers is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(parquet_folder)


def ingested_events(log: DataFrame) -> DataFrame:
    """Enriched events with the ``partition`` and ``offset`` that identify their message."""
    events = parse_events(log, keep=("partition", "offset")).withColumnRenamed("message_time", "timestamp")
    return events.withColumn("Cache_Control", F.lit("no-cache")).select(*INGESTED_COLUMNS)


def _batch_writer(all_events: str, types_root: str, datasets: Mapping[str, str]):
    names = F.create_map(*[F.lit(x) for pair in datasets.items() for x in pair])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch; it is parsed once and kept for the second.
        rows = batch.persist()
        try:
            write_batch(rows, batch_id, all_events)
            typed = rows.where(F.col("event_type").isin(*datasets)).withColumn(
                "dataset", F.element_at(names, F.col("event_type"))
            )
            write_batch(typed, batch_id, types_root, ["dataset"])
        finally:
            rows.unpersist()

    return write


def start_event_ingest(
    log: DataFrame,
    all_events: str,
    types_root: str,
    checkpoint: str,
    datasets: Mapping[str, str] = TYPE_DATASETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start landing the streaming envelope ``log``.

    ``available_now`` processes everything published so far and stops;
    otherwise the query keeps running with ``processing_time`` triggers.
    """
    writer = (
        ingested_events(log)
        .writeStream.foreachBatch(_batch_writer(all_events, types_root, datasets))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, all_events: str) -> DataFrame:
    """The landed events, one row per message, without the batch column; none if no message was an event."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(all_events).select(*INGESTED_COLUMNS)
