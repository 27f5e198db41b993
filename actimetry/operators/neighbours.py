"""Nearest places on the earth, without comparing all pairs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.operators.ranking import top_k_per_group
from actimetry.sinks.datasets import write_new_parquet
from actimetry.sinks.locations import fresh_location

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance over the earth's surface between two points in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    root = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(long1, long2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(root, F.lit(1.0))))


def _cells(side_km: float) -> list[Column]:
    """The cube of side ``side_km`` in which a point of the globe lies; cubes know no date line and no poles."""
    lat, long = F.radians("lat"), F.radians("long")
    axes = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS_KM / side_km) for axis in axes]


def nearest(places: DataFrame, k: int, first_km: float = 2.0) -> DataFrame:
    """The ``k`` other places nearest to each: ``id, neighbour_id, distance_km``, ties to the lower id.

    ``places`` has ``id``, ``lat`` and ``long``, without NULLs. Places meet in cubes
    as wide as a radius, so all within the radius are found; those that have
    fewer than ``k`` neighbours there try four times the radius, up to the whole
    globe. What each radius finds is stored, so that plans stay short.
    """
    radius, left, found = first_km, places, []
    steps = F.array(*(F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)))
    while True:
        whole_globe = radius > 4 * EARTH_RADIUS_KM
        x, y, z = _cells(radius)
        homes = places.select(
            F.struct(x.alias("x"), y.alias("y"), z.alias("z")).alias("cell"),
            F.col("id").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("long").alias("long2"),
        )
        around = left.select("*", F.explode(steps).alias("step")).select(
            "id", "lat", "long",
            F.struct(*((c + F.get("step", F.lit(i))).alias(n) for i, (c, n) in enumerate(zip((x, y, z), "xyz", strict=True)))).alias("cell"),
        )
        close = (
            around.join(homes, "cell")
            .where(F.col("id") != F.col("neighbour_id"))
            .select("id", "neighbour_id", great_circle_km(*map(F.col, ("lat", "long", "lat2", "long2"))).alias("distance_km"))
            .where(F.lit(whole_globe) | (F.col("distance_km") <= radius))
        )
        ranked = write_new_parquet(
            top_k_per_group(close, k, ["id"], [F.asc("distance_km"), F.asc("neighbour_id")]),
            fresh_location(places.sparkSession, "neighbours"),
        )
        enough = ranked.groupBy("id").count().where(F.lit(whole_globe) | (F.col("count") >= k)).select("id")
        found.append(ranked.join(enough, "id", "left_semi"))
        left = left.join(enough, "id", "left_anti")
        if whole_globe or left.isEmpty():
            break
        radius *= 4
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result
