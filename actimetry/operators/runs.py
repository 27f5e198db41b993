"""Joining successive rows of a key into runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_successive(
    rows: DataFrame,
    keys: Sequence[str],
    joins: Callable[[Callable[[str], Column]], Column],
    sums: Sequence[str],
    same: Sequence[str] = (),
) -> DataFrame:
    """Merge each row into the one before it where ``joins`` says so.

    ``rows`` has the ``keys``, ``first`` and ``last`` (the times a row spans), the
    columns ``sums``, which are added up, and ``same``, which are equal within a
    run. Rows of a key follow each other by ``first``. ``joins`` gets a function
    that gives a column's value in the row before. Merging is associative: a
    long sequence can be merged within blocks of time first, then across them,
    so that no task sorts all rows of a busy key.
    """
    by_time = Window.partitionBy(*keys).orderBy("first")
    joined = F.coalesce(joins(lambda name: F.lag(name).over(by_time)), F.lit(False))
    return (
        rows.withColumn("_begins", F.when(joined, 0).otherwise(1))
        .withColumn("_run", F.sum("_begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *[F.first(c).alias(c) for c in same],
            *[F.sum(c).alias(c) for c in sums],
        )
        .drop("_run")
    )
