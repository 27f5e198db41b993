"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash. A source that should give a part of its
words gives the documents whose hash lies below a threshold. The threshold
comes from histograms: words summed by source and hash bucket show the bucket
in which the running total crosses the budget, and only the documents of that
bucket are split into finer buckets. Thresholds are nested: a larger budget
keeps every document that a smaller one took. A source that should give more
words than it has repeats all its documents and then a part of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actimetry.llm.text import carried, joinable, stored, word_count

#: Four levels of 4,096 buckets: a bucket of the last level holds one document of 2**48.
HASH_BITS = 48
LEVEL_BITS = 12


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the distinct sources by code point, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.distinct().withColumn("weight", (rank % cycle + 1).cast("double"))


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, weight, source_size), one row for each source.

    The words of all sources are shared by weight. No source gets more than
    ``max_repeats`` times its size; what it can't take is shared by the others,
    by weight, until none is above its limit. In the end each source has the
    smaller of its limit and ``level * weight``; the level is found from
    running sums over the sources by limit per weight.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_repeats)), F.col("weight")
    ratio = F.col("_ratio")
    # Ties have the same ratio and meet the level together, so any order gives the same level.
    before = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weights_left = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / weights_left
    found = (
        sizes.withColumn("_limit", limit)
        .withColumn("_ratio", F.col("_limit") / weight)
        .withColumn("_level", level)
        .withColumn("_level", F.min(F.when(F.col("_level") <= ratio, F.struct("_ratio", "_level"))).over(everything)["_level"])
    )
    return found.withColumn("target", F.least("_limit", F.coalesce("_level", F.lit(0.0)) * weight)).drop(
        "_limit", "_ratio", "_level"
    )


def histogram(rows: DataFrame) -> DataFrame:
    """Words of ``rows`` (source, hash, size) by source and first-level hash bucket: at most 4,096 rows for each source."""
    return rows.groupBy("source", _bucket("hash", 0)).agg(F.sum("size").alias("size"))


def _bucket(name: str, level: int) -> Column:
    return F.shiftright(name, HASH_BITS - (level + 1) * LEVEL_BITS).alias("bucket")


def _boundary(buckets: DataFrame, budgets: DataFrame) -> DataFrame:
    """The bucket (source, at) in which each source's running total passes its budget, and what is left for it."""
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = budgets.select(F.col("source").alias("of"), "budget")
    crossed = (
        buckets.withColumn("upto", F.sum("size").over(upto))
        .join(budget, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("upto") > F.col("budget"))
        .groupBy("source")
        .agg(F.min(F.struct("bucket", "upto", "size", "budget")).alias("first"))
    )
    first = F.col("first")
    return crossed.select(
        F.col("source").alias("of"),
        first["bucket"].alias("at"),
        first["size"].alias("at_size"),
        (first["budget"] - (first["upto"] - first["size"])).alias("left"),
    )


def budget_thresholds(rows: DataFrame, buckets: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of ``budgets`` (source, budget), the hash (of, threshold) below which its rows fill the budget.

    ``rows`` has source, hash and size, ``buckets`` is their :func:`histogram`.
    The words below a threshold miss the budget by at most half of the row at
    the boundary; rows with the same hash stand or fall together. A source
    whose rows never pass the budget has no threshold and gives everything.
    """
    for level in range(HASH_BITS // LEVEL_BITS):
        if level:
            buckets = rows.groupBy("source", _bucket("hash", level)).agg(F.sum("size").alias("size"))
        found = stored(_boundary(buckets, budgets))
        budgets = found.select(F.col("of").alias("source"), F.col("left").alias("budget"))
        inside = F.col("source").eqNullSafe(F.col("of")) & (_bucket("hash", level) == F.col("at"))
        # One bucket in 4,096 goes on to the next level.
        rows = stored(rows.join(joinable(found), inside).select("source", "hash", "size"))
    return found.select("of", (F.col("at") + F.when(F.col("left") * 2 >= F.col("at_size"), 1).otherwise(0)).alias("threshold"))


def mix(
    documents: DataFrame,
    key: Sequence[str],
    weights: Callable[[DataFrame], DataFrame] = cycling_weights,
    max_repeats: int = 3,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Adds to every document how often the mix takes it.

    Columns ``size`` (words of the text, 0 for NULL), ``source_size``,
    ``target`` (words its source should give) and ``copies`` (0 to
    ``max_repeats``) are added, replacing columns of the same name. ``key``
    names the columns whose hash decides; with the same rows, reruns agree.
    ``weights`` maps the distinct sources to rows (source, weight). NULL is a
    source of its own. Texts without words are taken with the first or last
    of their source and don't count; an empty table gives an empty result.
    """
    sized = documents.select(
        carried(documents, "size", "source_size", "target", "copies"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS).alias("hash"),
    )
    rows = sized.select("source", "hash", "size")
    buckets = stored(histogram(rows))
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights(sizes.select("source")).select(F.col("source").alias("of"), "weight")
    shared = source_targets(
        sizes.join(weighted, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_repeats=max_repeats
    )
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0) + 1e-9)
    targets = stored(
        shared.withColumn("whole", whole).withColumn(
            "budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
        )
    )
    thresholds = budget_thresholds(rows, buckets, targets.select("source", "budget"))
    threshold = F.coalesce("threshold", F.lit(0)).alias("threshold")
    plan = stored(
        targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("mixed"), "source_size", "target", "whole", threshold
        )
    )
    copies = F.col("whole") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return sized.join(joinable(plan), F.col("source").eqNullSafe(F.col("mixed"))).select(
        "row.*", "size", "source_size", "target", F.least(copies, F.lit(max_repeats)).cast("int").alias("copies")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as its ``copies`` say."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.col("copies"), F.col("copies"))))
