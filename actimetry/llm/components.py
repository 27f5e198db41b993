"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Every node above its neighbour ``u`` is linked to the least node that ``u`` sees."""
    both = links.union(links.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _below_to_least(links: DataFrame) -> DataFrame:
    """Every node ``u`` and its lower neighbours are linked to the least of them; links point down."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The least node (``root``) of the component of every node that has a link.

    ``links`` has two columns of one ordered type, without NULLs; direction,
    repeats and links of a node to itself don't matter. Two kinds of step take
    turns until each component is a star around its least node, after a number
    of turns that grows with the logarithm of the longest path. Each turn is
    stored, so the plan stays short and a lost executor costs one turn.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    )
    mark = None
    while True:
        # Equal sums of hashes: the same links as before.
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark, links = found, stored(_below_to_least(_to_least(links)))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
