"""Equal-width histogram over the observed range of a numeric column.

Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``; the
last bin also holds ``hi``. A constant column is widened by 0.5 on each side.
Empty bins are kept with frequency 0 and NULL values are skipped.

The range is two scalar subqueries over the values, which Spark merges into a
single aggregate. Counting is a partial-then-final aggregate on the bin
number, so each task sends at most ``bins`` rows to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin of ``x`` whose edges are exactly ``lo + i * width``.

    A first guess from division can be off by one near an edge because of
    rounding; comparing with the edges themselves settles it.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower_edge = lo + guess.cast("double") * width
    upper_edge = lo + (guess + 1).cast("double") * width
    return (
        F.when((guess > 0) & (x < lower_edge), guess - 1)
        .when((guess < bins - 1) & (x >= upper_edge), guess + 1)
        .otherwise(guess)
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 24) -> DataFrame:
    """Histogram of ``values[column]`` → ``bin int, lo double, hi double, frequency bigint``.

    No rows when the column has no non-NULL value.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    present = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo0, hi0 = F.col("lo0"), F.col("hi0")
    constant = lo0 == hi0
    # One scalar subquery gives the (widened) range; each projection below
    # materialises it once as a struct column instead of repeating it.
    value_range = (
        present.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
        .select(
            F.struct(
                F.when(constant, lo0 - F.lit(0.5)).otherwise(lo0).alias("lo"),
                F.when(constant, hi0 + F.lit(0.5)).otherwise(hi0).alias("hi"),
            )
        )
        .scalar()
    )
    lo = F.col("r.lo")
    width = (F.col("r.hi") - lo) / F.lit(float(bins))

    counts = (
        present.select("x", value_range.alias("r"))
        .select(_bin_index(F.col("x"), lo, width, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    all_bins = values.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("bin"), value_range.alias("r")
    )
    return (
        all_bins.where(lo.isNotNull())
        .join(counts, "bin", "left")
        .select(
            F.col("bin"),
            (lo + F.col("bin").cast("double") * width).alias("lo"),
            (lo + (F.col("bin") + 1).cast("double") * width).alias("hi"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        )
    )
