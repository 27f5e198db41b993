"""Bounded reads of a message topic, and views of its messages as text.

A topic is read either from Kafka (``spark.read.format("kafka")``, earliest
to latest offset) or from a Parquet dataset with the same envelope columns
(``key, value, topic, partition, offset, timestamp, timestampType``), which is
how topics are archived and how they are replayed offline. Every transform in
this package takes the envelope DataFrame, whatever its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actimetry.schemas import ENVELOPE


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    parquet_path: str | None = None,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded batch read of ``topic`` as an envelope DataFrame.

    With ``bootstrap_servers`` this reads Kafka between the given offsets;
    ``min_partitions`` splits large topic partitions across more tasks. With
    ``parquet_path`` it reads the envelope dataset archived for ``topic``.
    """
    if (bootstrap_servers is None) == (parquet_path is None):
        raise ValueError("give exactly one of bootstrap_servers and parquet_path")
    if bootstrap_servers is not None:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
        )
        if min_partitions is not None:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    return read_envelope(spark, parquet_path)


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Read an envelope Parquet dataset with its declared schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def message_text(log: DataFrame) -> DataFrame:
    """The envelope with ``value`` decoded to UTF-8 text (NULL stays NULL)."""
    return log.withColumn("value", F.col("value").cast("string"))


def topic_peek(log: DataFrame, n: int | None = 20) -> DataFrame:
    """The first ``n`` messages (all when ``n`` is None) by partition, then offset.

    Returns ``partition, offset, value`` with the value as text, broken
    messages included.
    """
    ordered = log.select(
        "partition", "offset", F.col("value").cast("string").alias("value")
    ).orderBy("partition", "offset")
    return ordered if n is None else ordered.limit(n)


def topic_message_counts(log: DataFrame) -> DataFrame:
    """Messages per topic, to reconcile with the rows parsed from them."""
    return log.groupBy("topic").agg(F.count(F.lit(1)).alias("message_count"))
