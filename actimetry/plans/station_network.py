"""Stations as a network of trips: where traffic flows through, and which stations belong together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.sinks.locations import checkpointed

#: Steps of the ride computed in one job; also how many are combined into the next guess.
STEPS = 8


def _trips_between(trips: DataFrame) -> DataFrame:
    """``source, target, trips`` for every ordered pair of stations with trips, round trips included."""
    ends = trips.select(F.col("start_station_id").alias("source"), F.col("end_station_id").alias("target"))
    return ends.dropna().groupBy("source", "target").agg(F.count(F.lit(1)).alias("trips"))


def _combination(products: np.ndarray) -> np.ndarray:
    """Weights, with sum 1, of the steps whose combined change is smallest, given the changes' inner products.

    The last step alone is taken unless the combination is surely better.
    """
    last = np.zeros(len(products))
    last[-1] = 1.0
    if not products[-1, -1] > 0:
        return last
    size = np.sqrt(np.maximum(np.diag(products), np.finfo(float).tiny))
    scaled = np.linalg.lstsq(products / np.outer(size, size), 1 / size, rcond=1e-14)[0] / size
    if not abs(scaled.sum()) > 0:
        return last
    weights = scaled / scaled.sum()
    rounding = 1e-14 * (np.abs(weights) @ size) ** 2
    return weights if weights @ products @ weights + rounding < products[-1, -1] else last


def flow_shares(trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """The share of an endless ride's steps spent at each station: ``station_id, flow_share``.

    With probability ``follow`` the ride takes one of the trips that start where it is,
    each equally likely; otherwise, and where no trip starts, it goes on from any station.
    Trips with an unknown end don't count. The shares are above 0 and sum to 1.

    Every step joins the shares with the links between stations. The driver
    sees only inner products of the last :data:`STEPS` changes, from which it
    combines a better guess than the last step; links and shares stay distributed.
    """
    links = _trips_between(trips)
    leaving = links.groupBy("source").agg(F.sum("trips").alias("leaving"))
    moves = links.join(leaving, "source").select("source", "target", (F.col("trips") / F.col("leaving")).alias("chance"))
    stations = links.select(F.explode(F.array("source", "target")).alias("source")).distinct()
    # A row from each station to itself, without a chance, carries the earlier steps along.
    moves = checkpointed(moves.union(stations.select("source", F.col("source"), F.lit(None).cast("double"))))
    ranks = moves.where(F.col("chance").isNull()).select("source", F.array(F.lit(1.0)).alias("steps"))
    while True:
        for _ in range(STEPS):
            arriving = F.sum(F.col("chance") * F.element_at("steps", -1))
            ranks = (
                ranks.join(moves, "source")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    F.max(F.when(F.col("chance").isNull(), F.col("steps"))).alias("steps"),
                    (1 + follow * F.coalesce(arriving, F.lit(0.0))).alias("next"),
                )
                .select("source", F.concat("steps", F.array("next")).alias("steps"))
            )
        ranks = checkpointed(ranks)
        change = [F.get("steps", F.lit(i + 1)) - F.get("steps", F.lit(i)) for i in range(STEPS)]
        pairs = [(i, j) for i in range(STEPS) for j in range(i + 1)]
        *sums, moved, total = ranks.agg(
            *(F.sum(change[i] * change[j]) for i, j in pairs), F.sum(F.abs(change[-1])), F.sum(F.element_at("steps", -1))
        ).first()
        if total is None or moved <= tolerance * total:
            break
        products = np.zeros((STEPS, STEPS))
        for (i, j), value in zip(pairs, sums, strict=True):
            products[i, j] = products[j, i] = value
        guess = sum(float(w) * F.get("steps", F.lit(i + 1)) for i, w in enumerate(_combination(products)))
        ranks = ranks.select("source", F.array(guess).alias("steps"))
    # Stations without departures only scale the solution, so dividing by the sum settles them.
    return ranks.select(
        F.col("source").alias("station_id"), (F.element_at("steps", -1) / F.lit(total or 1.0)).alias("flow_share")
    )


def _exact(left: Column, right: Column) -> Column:
    """The product of two counts, without overflow or rounding."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def _weights_of_groups(groups: DataFrame) -> DataFrame:
    return groups.groupBy("label").agg(F.sum("weight").alias("label_weight"))


def _merged(groups: DataFrame, ties: DataFrame, doubled: int) -> DataFrame:
    """``groups`` after joining every two that gain most from each other; ``changed`` marks moved stations."""
    here = groups.select("station_id", "label")
    there = groups.select(F.col("station_id").alias("other_id"), F.col("label").alias("other"))
    weights = _weights_of_groups(groups)
    between = (
        ties.join(here, "station_id").join(there, "other_id").where(F.col("label") != F.col("other"))
        .groupBy("label", "other").agg(F.sum("trips").alias("trips"))
        .join(weights, "label")
        .join(weights.toDF("other", "other_weight"), "other")
        .withColumn("gain", _exact(F.lit(doubled), F.col("trips")) - _exact(F.col("label_weight"), F.col("other_weight")))
        .where("gain > 0")
    )
    # Both sides order their pairs alike, so the best pair of all is always taken.
    order = F.struct("gain", F.least("label", "other"), F.greatest("label", "other"))
    best = between.groupBy("label").agg(F.max(order).alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("sides"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    joined = best.where("sides = 2").select(F.col("high").alias("label"), F.col("low").alias("into"))
    return groups.join(joined, "label", "left").select(
        "station_id", "weight", F.coalesce("into", "label").alias("label"), F.col("into").isNotNull().alias("changed")
    )


def _moved(groups: DataFrame, ties: DataFrame, doubled: int, turn: int) -> DataFrame:
    """``groups`` after moves of single stations, at most one out of or into each group; ``changed`` marks them."""
    there = groups.select(F.col("station_id").alias("other_id"), F.col("label").alias("target"))
    # Each station may also stay alone, or keep its group without a tie to it.
    alone = F.concat_ws("/", F.col("station_id").cast("string"), F.lit(f"alone {turn}"))
    options = (
        ties.join(there, "other_id").select("station_id", "target", "trips")
        .union(groups.select("station_id", "label", F.lit(0).cast("long")))
        .union(groups.select("station_id", alone, F.lit(0).cast("long")))
        .groupBy("station_id", "target").agg(F.sum("trips").alias("trips"))
    )
    weights = _weights_of_groups(groups)
    homes = groups.join(weights, "label").withColumnRenamed("label_weight", "home_weight")
    rated = options.join(homes, "station_id").join(weights.toDF("target", "target_weight"), "target", "left")
    # What a group offers a station, whose own weight doesn't count in the group it leaves.
    own = F.col("target") == F.col("label")
    others = F.coalesce("target_weight", F.lit(0)) - F.when(own, F.col("weight")).otherwise(0)
    offer = _exact(F.lit(doubled), F.col("trips")) - _exact(F.col("weight"), others)
    best = rated.groupBy("station_id").agg(
        F.max(F.struct(offer.alias("offer"), own.alias("own"), "target")).alias("best"),
        F.max(F.when(own, offer)).alias("stay"),
        F.max("label").alias("label"),
    )
    wishes = best.where("best.offer > stay").select(
        "station_id", "label", F.col("best.target").alias("target"), (F.col("best.offer") - F.col("stay")).alias("gain")
    )
    # Moves that share no group add up; the best of all is always among them.
    touched = wishes.select("station_id", "target", "gain", F.explode(F.array("label", "target")).alias("touched"))
    first = touched.groupBy("touched").agg(F.max(F.struct("gain", "station_id", "target")).alias("move"))
    moves = first.groupBy("move.station_id", "move.target").count().where("count = 2").select("station_id", "target")
    return groups.join(moves, "station_id", "left").select(
        "station_id", "weight", F.coalesce("target", "label").alias("label"), F.col("target").isNotNull().alias("changed")
    )


def _settled(groups: DataFrame, ties: DataFrame, doubled: int) -> DataFrame:
    """``groups`` merged and moved until neither a merge nor a single move gains anything."""
    turn, idle, merging = 0, 0, False
    while idle < 2:
        turn += 1
        step = _merged(groups, ties, doubled) if merging else _moved(groups, ties, doubled, turn)
        step = checkpointed(step)
        groups = step.drop("changed")
        if step.where("changed").isEmpty():
            idle, merging = idle + 1, not merging
        else:
            idle = 0
    return groups


def communities(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Groups of stations within which most trips stay: ``station_id, community, inside_share``.

    Stations are tied by the trips between them, in either direction; round
    trips and unknown ends don't count. A grouping is good if more trips stay inside than chance would
    have it (modularity). ``areas`` (``station_id``, ``area``) is a known grouping to start from, stations
    without an area alone. Every merge and move improves it, and no single move improves the result.

    ``community`` is the lowest station id of the group, ``inside_share`` the share of the station's
    trips that stay in it. Gains are whole numbers and ties go by name, so reruns agree.
    """
    links = _trips_between(trips).where(F.col("source") != F.col("target"))
    both = links.union(links.select("target", "source", "trips"))
    pair = (F.col("source").alias("station_id"), F.col("target").alias("other_id"))
    ties = checkpointed(both.groupBy(*pair).agg(F.sum("trips").alias("trips")))
    stations = ties.groupBy("station_id").agg(F.sum("trips").alias("weight"))
    doubled = stations.agg(F.sum("weight")).first()[0] or 0
    name = F.col("station_id").cast("string")
    known = areas.where(F.col("area").isNotNull()).groupBy("station_id").agg(F.min("area").alias("area"))
    by_area = stations.join(known, "station_id", "left").select(
        "station_id", "weight", F.coalesce(F.concat(F.lit("area "), "area"), name).alias("label")
    )
    groups = _settled(checkpointed(by_area), ties, doubled)
    named = groups.join(groups.groupBy("label").agg(F.min("station_id").alias("community")), "label")
    homes = named.select("station_id", "weight", "community")
    others = named.select(F.col("station_id").alias("other_id"), F.col("community").alias("other"))
    inside = F.sum(F.when(F.col("community") == F.col("other"), F.col("trips")).otherwise(0))
    return (
        ties.join(homes, "station_id").join(others, "other_id")
        .groupBy("station_id", "community")
        .agg((inside / F.sum("trips")).alias("inside_share"))
    )
