"""Running sums per key over an ordered sequence, without one task per key.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a key holding a third of the rows makes that task hold a third of
the data. :func:`keyed_prefix_scan` computes the same running values as a
two-level scan instead:

1. range-partition the rows by ``(key, order)`` into ``chunks`` contiguous
   chunks (a hot key spans many chunks);
2. run the window inside each (key, chunk) only and store the result as
   Parquet in the shared checkpoint folder, which fixes each row's chunk and
   cuts the lineage;
3. summarise every (key, chunk) in one row (its total and lowest running
   sum) and scan those few rows per key;
4. join each row with its chunk's summary to turn local values into global
   ones.

The largest task holds about ``rows / chunks`` rows whatever the skew, and
the summaries have one row per (key, chunk). Chunks are sized by counting and
sampling the rows first, so pass rows that are stored, not the result of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actimetry.sinks.locations import fresh_location

CHUNK = "_scan_chunk"
#: Rows that one task sorts at most, on average, if the caller sets no number of chunks.
ROWS_PER_CHUNK = 2_000_000


def keyed_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``prefix_sum`` and ``later_min`` to ``df``.

    ``prefix_sum`` is the running sum of ``value`` within the key, in
    ``order``, including the row itself. ``later_min`` is the smallest
    ``prefix_sum`` of the key's later rows (NULL for its last row). Key
    columns must not be NULL; ``order`` must be unique within a key.
    """
    spark = df.sparkSession
    if chunks is None:
        chunks = chunk_count(df)
    local = chunk_running_values(assign_chunks(df, keys, order, chunks), [*keys, CHUNK], order, value)
    # Written once as Parquet in the shared checkpoint folder: this fixes each
    # row's chunk with its local sums and cuts the lineage, and the summary
    # and the final join both read the stored rows.
    stored = fresh_location(spark, "prefix-scan")
    local.write.parquet(stored)
    local = spark.read.parquet(stored)

    per_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    later_chunks = Window.partitionBy(*keys).orderBy(F.desc(CHUNK))
    summary = (
        local.groupBy(*keys, CHUNK)
        .agg(F.sum(value).alias("_total"), F.min("_local_sum").alias("_lowest"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_total").over(per_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).cast("long"),
        )
        .withColumn("_chunk_lowest", F.col("_before") + F.col("_lowest"))
        .withColumn(
            "_later_chunks_min",
            F.min("_chunk_lowest").over(later_chunks.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(*keys, CHUNK, "_before", "_later_chunks_min")
    )

    joined = local.join(summary, [*keys, CHUNK])
    later_in_chunk: Column = F.col("_before") + F.col("_local_later_min")
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_local_sum")).cast("long").alias("prefix_sum"),
        F.least(later_in_chunk, F.col("_later_chunks_min")).cast("long").alias("later_min"),
    )


def chunk_count(df: DataFrame) -> int:
    """Chunks for ``df``: at most ``ROWS_PER_CHUNK`` rows each, and no fewer than shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_CHUNK))


def assign_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunks: int) -> DataFrame:
    """Add the chunk number: ``chunks`` contiguous ranges of ``(keys, order)``.

    Range partitioning samples the data to cut it into ranges of about equal
    size, so a key holding many rows spans several chunks.
    """
    return df.repartitionByRange(chunks, *[F.col(c) for c in (*keys, *order)]).withColumn(
        CHUNK, F.spark_partition_id()
    )


def chunk_running_values(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Add ``_local_sum`` (running sum of ``value``) and ``_local_later_min`` (smallest
    running sum of the later rows) within each ``group``, in ``order``.

    Both use frames that grow from the start of their ordering, which Spark
    updates row by row. A frame that runs to the end ("1 following ..
    unbounded following") would be recomputed for every row, quadratic in the
    group size, so the later minimum is a running minimum in descending order.
    """
    forward = Window.partitionBy(*group).orderBy(*order)
    backward = Window.partitionBy(*group).orderBy(*[F.desc(c) for c in order])
    return df.withColumn(
        "_local_sum", F.sum(value).over(forward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        "_local_later_min", F.min("_local_sum").over(backward.rowsBetween(Window.unboundedPreceding, -1))
    )


def keyed_last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``last_before``: the last non-NULL ``value`` among the key's earlier rows.

    The same two-level scan as :func:`keyed_prefix_scan`: within each chunk a
    window carries the last value forward, each (key, chunk) is summarised by
    its last value, and a scan over those summaries carries values across
    chunks. Key columns must not be NULL; ``order`` must be unique within a key.
    """
    spark = df.sparkSession
    if chunks is None:
        chunks = chunk_count(df)
    earlier = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = assign_chunks(df, keys, order, chunks).withColumn(
        "_local_last", F.last(value, ignorenulls=True).over(earlier)
    )
    stored = fresh_location(spark, "last-value-scan")
    local.write.parquet(stored)
    local = spark.read.parquet(stored)

    present = F.col(value).isNotNull()
    previous_chunks = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        local.groupBy(*keys, CHUNK)
        .agg(F.max_by(F.when(present, F.col(value)), F.when(present, F.struct(*order))).alias("_chunk_last"))
        .withColumn("_carried", F.last("_chunk_last", ignorenulls=True).over(previous_chunks))
        .select(*keys, CHUNK, "_carried")
    )
    return local.join(summary, [*keys, CHUNK]).select(
        *df.columns, F.coalesce(F.col("_local_last"), F.col("_carried")).alias("last_before")
    )
