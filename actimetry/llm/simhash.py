"""Grouping texts whose SimHash fingerprints differ in a few bits.

The bits are split into partitions. If every partition ``i`` of two
fingerprints differed in more than ``radius[i]`` bits, with radii that sum to
``distance - partitions + 1``, the fingerprints would differ in more than
``distance`` bits. So it is enough to compare fingerprints that are within the
radius in some partition (a radius of -1 skips the partition):

1. Bits that agree or disagree together share a partition, which leaves the
   others more selective.
2. The radii are those with the fewest expected candidates, found by dynamic
   programming over the partitions.
3. Fingerprints meet in buckets named by a partition's bits, or by every value
   within its radius, and pairs are verified on all bits.

Large groups of near copies crowd a bucket. Members of a crowded bucket are not
paired: each is listed under every value half the distance away. Fingerprints
within the distance share such a value, and all under one value are linked to
one of them. That is exact, and the rows grow with the members, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.components import connected
from actimetry.llm.fingerprints import BITS, fingerprints
from actimetry.llm.text import carried, stored

#: Members from which a bucket is crowded: beyond it, listing values costs less than pairing.
CROWD = 128


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _bit_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of bits is set together, summed over a partition of the table."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        raw = batch["fingerprint"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(raw, axis=1)[:, ::-1].astype(np.float32)
        total += bits.T @ bits
    low, high = np.triu_indices(BITS)
    yield pd.DataFrame({"low": low, "high": high, "together": total[low, high].astype(np.int64)})


def correlated_partitions(together: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Bits 0 to 63 in ``parts`` groups of nearly equal size, correlated bits in one group."""
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def expected_cost(group: Sequence[int], share: np.ndarray, count: int, same: float, most: int) -> list[float]:
    """Expected work of a partition for radii -1 (none) to ``most``.

    ``same`` is the number of pairs that agree in all bits of the group, as
    counted. For wider radii it is scaled as if bits differed independently.
    Every value looked up counts as much as a candidate.
    """
    differ = 2 * share[list(group)] * (1 - share[list(group)])
    chances = np.array([1.0])
    for d in differ:
        chances = np.convolve(chances, [1 - d, d])[: most + 1]
    within = np.cumsum(chances) / max(chances[0], 1e-300)
    probes = np.cumsum([comb(len(group), r) for r in range(most + 1)])
    return [0.0] + [count * float(p) + same * float(w) for p, w in zip(probes, within[: most + 1], strict=True)]


def allocate(costs: Sequence[Sequence[float]], total: int) -> list[int]:
    """Radii (-1 or more) of least summed cost whose sum is ``total``; ``costs[i][r + 1]`` is the cost of radius r."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (paid, radii) in best.items():
            for radius, price in enumerate(cost, -1):
                option = (paid + price, [*radii, radius])
                if spent + radius not in reached or option < reached[spent + radius]:
                    reached[spent + radius] = option
        best = reached
    return best[total][1]


def _mask(bits: Sequence[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def _masks(bits: Sequence[int], most: int) -> list[int]:
    """Every mask of at most ``most`` of the ``bits``."""
    return [_mask(chosen) for r in range(most + 1) for chosen in combinations(bits, r)]


def _values(found: Column, bits: Sequence[int], most: int) -> Column:
    """``found`` with every change of at most ``most`` of the ``bits``, as an array."""
    return F.transform(F.array(*map(F.lit, _masks(bits, most))), lambda mask: found.bitwiseXOR(mask))


def _buckets(part: int, value: Column, bits: Sequence[int], radius: int) -> Column:
    """The buckets in which a fingerprint with ``value`` in a partition looks; the first is its own."""
    return F.transform(
        _values(value, bits, radius),
        lambda near, k: F.struct(F.lit(part).alias("part"), near.alias("value"), (k == 0).alias("own")),
    )


def plan_partitions(distinct: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits (lists of positions) and their radii for the fingerprints in ``distinct``."""
    parts = distance + 1
    sums = (
        distinct.select("fingerprint")
        .mapInPandas(_bit_products, "low int, high int, together long")
        .groupBy("low", "high")
        .agg(F.sum("together").alias("together"))
        .toPandas()
    )
    together = np.zeros((BITS, BITS))
    together[sums["low"], sums["high"]] = together[sums["high"], sums["low"]] = sums["together"]
    count = distinct.count()
    groups = correlated_partitions(together, count, parts)
    own = [_buckets(i, F.col("fingerprint").bitwiseAND(_mask(g)), g, 0) for i, g in enumerate(groups)]
    same = {
        row["part"]: float(row["pairs"])
        for row in distinct.select(F.inline(F.concat(*own)))
        .groupBy("part", "value")
        .count()
        .groupBy("part")
        .agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs"))
        .collect()
    }
    share = np.diag(together) / max(count, 1)
    costs = [expected_cost(g, share, count, same.get(i, 0.0), distance) for i, g in enumerate(groups)]
    return list(zip(groups, allocate(costs, distance - parts + 1), strict=True))


def links(distinct: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other, directly or in steps."""
    own = F.col("fingerprint")
    buckets = []
    for part, (bits, radius) in enumerate(plan_partitions(distinct, distance)):
        if radius < 0:
            continue
        buckets.append(_buckets(part, own.bitwiseAND(_mask(bits)), bits, radius))
    members = stored(distinct.select(own, F.inline(F.concat(*buckets))))
    crowded = members.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value")

    calm = members.join(crowded, ["part", "value"], "left_anti")
    a = calm.where("own").select("part", "value", own.alias("a"))
    b = calm.select("part", "value", own.alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # A pair meets from both sides, so with a radius above 0 either order finds it.
    pairs = a.join(b, ["part", "value"]).where((F.col("a") != F.col("b")) & near).select("a", "b")

    # Values up to half the distance away; with an odd distance one of two reaches a step further.
    reach, inner = (distance + 1) // 2, len(_masks(range(BITS), distance // 2))
    listed = (
        members.join(crowded, ["part", "value"], "left_semi")
        .select(own)
        .distinct()
        .select(own.alias("b"), F.posexplode(_values(own, range(BITS), reach)).alias("k", "value"))
    )
    centres = listed.groupBy("value").agg(F.min(F.when(F.col("k") < inner, F.col("b"))).alias("a"))
    through = listed.join(centres, "value").where(F.col("a") != F.col("b")).select("a", "b")
    return pairs.union(through)


def _groups(marked: DataFrame, distance: int) -> DataFrame:
    """The group (``of``, ``group``, ``component_id``) of every fingerprint of ``marked`` (``key``, ``fingerprint``)."""
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("first")))
    roots = stored(connected(links(distinct, distance)))
    linked = distinct.join(roots, F.col("fingerprint") == F.col("node"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").join(smallest, "root", "left")
    return grouped.select(
        F.col("fingerprint").alias("of"),
        F.coalesce("root", "fingerprint").alias("group"),
        F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id"),
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds ``fingerprint`` (long), ``group`` (long, one value for each group) and ``component_id`` to every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; a group is everything reachable over links, and ``component_id`` is
    its smallest ``key``. NULL keys don't count; a group without others has a
    NULL ``component_id``. NULL texts and texts without words have the
    fingerprint 0 and are linked like any other. Added columns replace columns
    of the same name.
    """
    marked = stored(
        documents.select(
            carried(documents, "fingerprint", "group", "component_id"),
            F.col(key).alias("key"),
            fingerprints(F.col(text), shingle_words).alias("fingerprint"),
        )
    )
    groups = _groups(marked, distance)
    return marked.join(groups, F.col("fingerprint") == F.col("of")).select("row.*", "fingerprint", "group", "component_id")


def keep_one(documents: DataFrame, shingle_words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest ``key`` of each group, with its own columns only.

    NULL keys come last. Among rows with the same key a hash of the whole row decides, so reruns agree, and
    of equal rows one stays. Groups are found on keys and fingerprints alone; the texts
    move once, to meet the rows that stay.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    # A struct, since NULL keys are equal inside one.
    place = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text), F.to_json(F.struct(*others))).alias("hash"))
    marked = stored(
        documents.select(
            F.col(key).alias("key"), fingerprints(F.col(text), shingle_words).alias("fingerprint"), place.alias("place")
        )
    )
    order = F.struct(F.col("key").isNull(), F.col("place"))
    kept = (
        marked.join(_groups(marked, distance), F.col("fingerprint") == F.col("of"))
        .groupBy("group")
        .agg(F.min_by("place", order).alias("place"))
        .select("place")
    )
    rows = documents.select(place.alias("place"), F.struct("*").alias("row"))
    return rows.join(kept, "place", "left_semi").dropDuplicates(["place"]).select("row.*")
