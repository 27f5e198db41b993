"""Publishing messages to a topic: Kafka, or an envelope Parquet archive offline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(
    messages: DataFrame,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    parquet_path: str | None = None,
) -> None:
    """Publish ``messages`` (``key``, ``value`` binary; optional ``offset``) to ``topic``.

    With ``bootstrap_servers`` the rows go to Kafka, which assigns partitions
    and offsets. With ``parquet_path`` they are appended to an envelope
    archive: ``partition`` is the Spark partition that wrote the row,
    ``offset`` comes from the caller's column, and ``timestamp`` is the
    publish time.
    """
    if (bootstrap_servers is None) == (parquet_path is None):
        raise ValueError("give exactly one of bootstrap_servers and parquet_path")
    if bootstrap_servers is not None:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    offset = F.col("offset") if "offset" in messages.columns else F.monotonically_increasing_id()
    envelope = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        offset.cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(parquet_path)
