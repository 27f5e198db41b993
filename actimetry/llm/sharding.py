"""Placing rows in a weighted tree of regions, racks and shards.

A row descends the tree level by level. At each level every child draws a
number from a hash of the row's key and the child's name, scaled by the
child's weight (the summed weight of its shards), and the smallest draw wins.
A child therefore takes rows in proportion to its weight, and its draw does
not depend on its siblings. When weights change, rows only move into subtrees
that gained weight or out of subtrees that lost it; rows below an unchanged
subtree that stay in it keep their shard.

A shard that joins as a region of its own (:func:`numbered_shards` does this
when the last region is full) takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Doubles hold 53 bits exactly, so a draw uses the upper 53 of 64 hash bits.
DRAW_BITS = 53


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its share of the rows relative to others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def numbered_shards(count: int, racks: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Shards 0 to ``count - 1`` of equal weight, filling one region of ``racks`` racks after another."""
    in_region = racks * shards_per_rack
    return [
        Shard(n, f"region-{n // in_region}", f"rack-{n // in_region}-{n % in_region // shards_per_rack}")
        for n in range(count)
    ]


def _draw(key: Sequence[Column], name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``, fixed by the key and the child's name."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), *key), 64 - DRAW_BITS)
    return -F.ln((bits + F.lit(0.5)) / F.lit(float(2**DRAW_BITS))) / F.lit(weight)


def _descend(
    key: Sequence[Column], shards: Sequence[Shard], levels: Sequence[Callable[[Shard], str]]
) -> Column:
    """The shard number reached below the node that holds ``shards``."""
    if len(shards) == 1:
        return F.lit(shards[0].number)
    level, *deeper = levels
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        children.setdefault(level(shard), []).append(shard)
    if len(children) == 1:
        return _descend(key, shards, deeper)
    draws = F.array(
        *(
            F.struct(_draw(key, name, sum(s.weight for s in below)).alias("draw"), F.lit(i).alias("child"))
            for i, (name, below) in enumerate(children.items())
        )
    )
    below = F.array_min(draws)["child"]
    if not deeper:
        return F.element_at(F.array(*(F.lit(s[0].number) for s in children.values())), below + 1)
    # The draws stand once, as the argument of a lambda; only the chosen branch descends.
    chosen = F.transform(
        F.array(below),
        lambda child: _branches(child, [_descend(key, s, deeper) for s in children.values()]),
    )
    return F.element_at(chosen, 1)


def _branches(child: Column, results: Sequence[Column]) -> Column:
    found = F.when(child == 0, results[0])
    for i, result in enumerate(results[1:], 1):
        found = found.when(child == i, result)
    return found


def shard_of(key: Sequence[Column], shards: Sequence[Shard]) -> Column:
    """The number of the shard that the row with ``key`` belongs to (NULL keys are a key like any other)."""
    open_shards = [s for s in shards if s.weight > 0]
    if not open_shards:
        raise ValueError("no shard has a weight above 0")
    if len({s.number for s in shards}) < len(shards):
        raise ValueError("two shards have the same number")
    levels = [lambda s: s.region, lambda s: s.rack, lambda s: f"shard-{s.number}"]
    return _descend(key, open_shards, levels).cast("int")


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot", chunks: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in column ``slot``.

    Shards are cut into ``chunks`` by a hash of the columns ``order``, each
    chunk is numbered on its own, and the rows in earlier chunks are added. No
    task sorts a whole shard. Rows equal in all of ``order`` get neighbouring
    numbers in any order.
    """
    cut = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    sizes = cut.groupBy(shard, "_chunk").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(shard).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_chunk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_chunk").orderBy(*order)
    numbered = cut.withColumn("_row", F.row_number().over(within) - 1)
    # One row for each shard and chunk, whatever the number of rows.
    return (
        numbered.join(F.broadcast(starts), [shard, "_chunk"])
        .withColumn(slot, (F.col("_start") + F.col("_row")).cast("long"))
        .drop("_chunk", "_start", "_row")
    )
