"""Matching departures with arrivals, first in first out, without one task per queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actimetry.operators.scans import CHUNK, assign_chunks, chunk_count
from actimetry.sinks.locations import fresh_location


def queue_numbers(events: DataFrame, keys: Sequence[str], order: Sequence[str], step: str, chunks: int | None = None) -> DataFrame:
    """Add ``number``: which arrival of its queue an event is, or which one a departure takes.

    ``step`` is 1 for an arrival and -1 for a departure. Departures take the
    earliest arrival still there; one that finds none has no effect and a NULL
    number. ``keys`` must not be NULL and ``order`` is unique within them.

    Let the level be the running sum of steps. A departure without effect is
    one that takes the level below zero and all earlier levels. So the lowest
    earlier level tells how many had none, and the departures before minus those
    number the others. Levels are computed in contiguous chunks of rows and
    carried over by one row for each queue and chunk (see
    :mod:`actimetry.operators.scans`), so a busy queue is spread over tasks.
    """
    spark = events.sparkSession
    so_far = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    local = (
        assign_chunks(events, keys, order, chunks or chunk_count(events))
        .withColumn("_arrived", F.count_if(F.col(step) == 1).over(so_far))
        .withColumn("_level", F.sum(step).over(so_far))
        .withColumn("_lowest", F.min("_level").over(earlier))
    )
    path = fresh_location(spark, "queue-scan")
    local.write.parquet(path)
    local = spark.read.parquet(path)

    chunks_before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        local.groupBy(*keys, CHUNK)
        .agg(F.max("_arrived").alias("_arrivals"), F.sum(step).alias("_change"), F.min("_level").alias("_least"))
        .withColumn("_arrivals_before", F.coalesce(F.sum("_arrivals").over(chunks_before), F.lit(0)))
        .withColumn("_level_before", F.coalesce(F.sum("_change").over(chunks_before), F.lit(0)))
        .withColumn("_least", F.col("_level_before") + F.col("_least"))
        .withColumn("_least_before", F.min("_least").over(chunks_before))
        .select(*keys, CHUNK, "_arrivals_before", "_level_before", "_least_before")
    )
    arrived = F.col("_arrivals_before") + F.col("_arrived")
    level = F.col("_level_before") + F.col("_level")
    lowest = F.least(F.lit(0), F.col("_least_before"), F.col("_level_before") + F.col("_lowest"))
    taken = F.when(level >= lowest, arrived - level + lowest)
    return local.join(summary, [*keys, CHUNK]).select(
        *events.columns, F.when(F.col(step) == 1, arrived).otherwise(taken).alias("number")
    )
