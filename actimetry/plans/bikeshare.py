"""Bike-share analyses: demand, routes, commuting and dock shortages.

Inputs are three DataFrames:

* ``trips``: one row per trip (``trip_id``, ``duration_sec``, ``start_date``,
  ``end_date``, station ids and names at both ends, ``bike_number``,
  ``subscriber_type``);
* ``stations``: the station dimension (``station_id``, ``name``, ``landmark``,
  the city, also called the region);
* ``status``: dock snapshots (``station_id``, ``bikes_available``,
  ``docks_available``, ``time``).

A route is the pair ``(start_station_name, end_station_name)`` as stored, so
routes are keyed by name, not id. "Empty" is ``bikes_available = 0`` and
"full" is ``docks_available = 0``; both count snapshots, repeats included.
Days and hours are taken on the UTC clock.

Scale notes. Trips and snapshots are facts that grow without bound; stations
are a small dimension. Every analysis that needs station attributes first
aggregates the facts down to one row per station (or station pair and name
pair) with a partial-then-final aggregate, and only then joins the
dimension. The join therefore never sees the raw facts, a hot station costs
one partial row per task instead of a skewed join key, and Spark's planner
broadcasts the dimension only while its estimated size stays under
``spark.sql.autoBroadcastJoinThreshold`` (it falls back to a shuffled join
beyond that). Rankings end in ``orderBy(...).limit(k)``, which keeps k rows
per task instead of sorting everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actimetry.functions.timeparts import (
    MICROS_PER_HOUR,
    clock_seconds,
    fractional_hour,
    is_weekday,
    is_weekend,
    seconds_of_day,
    utc_day_number,
    utc_hour,
)
from actimetry.operators.histogram import equal_width_histogram
from actimetry.operators.neighbours import nearest
from actimetry.operators.ranking import rows_at_extreme, top_k, top_k_per_group
from actimetry.operators.runs import merge_successive
from actimetry.operators.scans import chunk_count, keyed_last_before
from actimetry.operators.shares import percentage_expr
from actimetry.sinks.datasets import export_csv, write_new_parquet
from actimetry.sinks.locations import fresh_location

ROUTE = ("start_station_name", "end_station_name")

# Clock windows of the morning and afternoon trip counts, inclusive, in seconds.
MORNING = (clock_seconds(1, 0, 0), clock_seconds(11, 59, 59))
AFTERNOON = (clock_seconds(12, 0, 0), clock_seconds(23, 59, 59))

# Commuting peak hours used by the station demand rankings.
PEAK_HOURS = (8, 9, 10, 16, 17, 18)


def _count_rows(name: str):
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------- trip facts


def trip_count(trips: DataFrame) -> DataFrame:
    """``number_of_trips``: distinct non-NULL ``trip_id`` values."""
    return trips.agg(F.count_distinct("trip_id").alias("number_of_trips"))


def trip_key_check(trips: DataFrame) -> DataFrame:
    """Whether ``trip_id`` identifies trips: rows, distinct ids, NULL ids and the verdict."""
    counted = trips.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("trip_id").alias("distinct_trip_ids"),
        F.count_if(F.col("trip_id").isNull()).alias("null_trip_ids"),
    )
    return counted.withColumn(
        "is_unique",
        (F.col("row_count") == F.col("distinct_trip_ids")) & (F.col("null_trip_ids") == 0),
    )


def trip_time_span(trips: DataFrame) -> DataFrame:
    """``earliest_start_date`` and ``latest_end_date`` over all trips (NULLs ignored)."""
    return trips.agg(
        F.min("start_date").alias("earliest_start_date"),
        F.max("end_date").alias("latest_end_date"),
    )


def bike_count(trips: DataFrame) -> DataFrame:
    """``number_of_bikes``: distinct non-NULL ``bike_number`` values."""
    return trips.agg(F.count_distinct("bike_number").alias("number_of_bikes"))


def trips_by_rider_type(trips: DataFrame) -> DataFrame:
    """Trips (non-NULL ``trip_id``) per ``subscriber_type``; NULL is its own group."""
    return trips.groupBy("subscriber_type").agg(F.count("trip_id").alias("number_of_trips"))


def popular_routes(trips: DataFrame, k: int | None = None) -> DataFrame:
    """Trips per route, busiest first, then by the two names; all routes unless ``k``."""
    per_route = trips.groupBy(*ROUTE).agg(F.count("trip_id").alias("count_id"))
    ranked = top_k(
        per_route,
        k,
        [F.desc("count_id"), F.asc_nulls_first(ROUTE[0]), F.asc_nulls_first(ROUTE[1])],
    )
    return ranked.select("count_id", *ROUTE)


def longest_trips(trips: DataFrame) -> DataFrame:
    """Every trip whose ``duration_sec`` equals the maximum, with ``duration_hour``."""
    longest = rows_at_extreme(trips.where(F.col("duration_sec").isNotNull()), "duration_sec", "max")
    return longest.select(
        "trip_id",
        *ROUTE,
        "start_date",
        "end_date",
        (F.col("duration_sec").cast("double") / F.lit(3600.0)).alias("duration_hour"),
    )


def _round_trips(trips: DataFrame) -> DataFrame:
    # Equality is NULL (so false) when either name is NULL.
    return trips.where(F.col(ROUTE[0]) == F.col(ROUTE[1]))


def roundtrip_count(trips: DataFrame) -> DataFrame:
    """``total_roundtrips``: trips whose start and end station names are equal."""
    return _round_trips(trips).agg(F.count("trip_id").alias("total_roundtrips"))


def top_roundtrip_stations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` station name pairs with the most round trips."""
    per_station = _round_trips(trips).groupBy(*ROUTE).agg(F.count("trip_id").alias("trip_id_count"))
    return top_k(
        per_station, k, [F.desc("trip_id_count"), F.asc(ROUTE[0]), F.asc(ROUTE[1])]
    ).select("trip_id_count", *ROUTE)


def _clock_window_count(trips: DataFrame, window: tuple[float, float], name: str) -> DataFrame:
    lo, hi = window
    start, end = seconds_of_day("start_date"), seconds_of_day("end_date")
    inside = start.between(lo, hi) & end.between(lo, hi)
    return trips.agg(F.count_if(inside).alias(name))


def morning_trips(trips: DataFrame, window: tuple[float, float] = MORNING) -> DataFrame:
    """Trips whose start and end clock times both lie in the morning window."""
    return _clock_window_count(trips, window, "morning_trips")


def afternoon_trips(trips: DataFrame, window: tuple[float, float] = AFTERNOON) -> DataFrame:
    """Trips whose start and end clock times both lie in the afternoon window."""
    return _clock_window_count(trips, window, "afternoon_trips")


# ------------------------------------------------------- weekday / weekend trips


def _both_ends(trips: DataFrame, day_test) -> DataFrame:
    return trips.where(day_test("start_date") & day_test("end_date"))


def weekday_trips(trips: DataFrame) -> DataFrame:
    """Trips that start and end on Monday to Friday."""
    return _both_ends(trips, is_weekday)


def weekend_trips(trips: DataFrame) -> DataFrame:
    """Trips that start and end on Saturday or Sunday."""
    return _both_ends(trips, is_weekend)


def _trip_hours(trips: DataFrame) -> DataFrame:
    return trips.select(
        "trip_id",
        fractional_hour("start_date").alias("start_hour"),
        fractional_hour("end_date").alias("end_hour"),
    )


def weekday_trip_hours(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Weekday trips with fractional start and end hours, by start hour."""
    hours = _trip_hours(weekday_trips(trips))
    return hours.orderBy("start_hour", "trip_id") if ordered else hours


def export_weekday_trip_hours(trips: DataFrame, path: str, max_rows: int | None = None) -> DataFrame:
    """Write :func:`weekday_trip_hours` as CSV files with a header, in start-hour order.

    ``max_rows`` keeps the first rows in (start_hour, trip_id) order. Fails if
    ``path`` exists. Returns the files read back.
    """
    return export_csv(weekday_trip_hours(trips, ordered=False), path, ["start_hour", "trip_id"], max_rows)


def weekend_trip_hours(trips: DataFrame) -> DataFrame:
    """Weekend trips with fractional start and end hours; order is free."""
    return _trip_hours(weekend_trips(trips))


def weekday_trip_durations(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Weekday trips with ``trip_duration_min``, longest first."""
    durations = weekday_trips(trips).select(
        "trip_id", (F.col("duration_sec").cast("double") / F.lit(60.0)).alias("trip_duration_min")
    )
    return durations.orderBy(F.desc_nulls_last("trip_duration_min"), "trip_id") if ordered else durations


def short_trip_share(trips: DataFrame, max_minutes: float = 30) -> DataFrame:
    """Percentage of weekday trips lasting at most ``max_minutes`` minutes."""
    durations = weekday_trip_durations(trips, ordered=False)
    return durations.agg(
        percentage_expr(F.col("trip_duration_min") <= F.lit(float(max_minutes))).alias("percentage")
    )


def weekday_start_histogram(trips: DataFrame, bins: int = 24) -> DataFrame:
    """Histogram of weekday trip start hours."""
    return equal_width_histogram(weekday_trip_hours(trips, ordered=False), "start_hour", bins)


def weekday_end_histogram(trips: DataFrame, bins: int = 24) -> DataFrame:
    """Histogram of weekday trip end hours."""
    return equal_width_histogram(weekday_trip_hours(trips, ordered=False), "end_hour", bins)


def weekend_start_histogram(trips: DataFrame, bins: int = 24) -> DataFrame:
    """Histogram of weekend trip start hours."""
    return equal_width_histogram(weekend_trip_hours(trips), "start_hour", bins)


def weekday_peak_hours(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` start hours with the most weekday trips."""
    per_hour = (
        weekday_trips(trips)
        .groupBy(utc_hour("start_date").alias("start_hour"))
        .agg(_count_rows("start_hour_freq"))
    )
    return top_k(per_hour, k, [F.desc("start_hour_freq"), F.asc("start_hour")])


def peak_station_demand(
    trips: DataFrame,
    hours: Sequence[int] = PEAK_HOURS,
    k: int = 10,
    subscriber_type: str | None = None,
) -> DataFrame:
    """Top ``k`` (start hour, start station, rider type) groups of peak weekday departures.

    Only the start must fall on a weekday. With ``subscriber_type`` the trips
    of that rider type alone are ranked.
    """
    departures = trips.where(is_weekday("start_date")).withColumn("start_hour", utc_hour("start_date"))
    departures = departures.where(F.col("start_hour").isin(*hours))
    if subscriber_type is not None:
        departures = departures.where(F.col("subscriber_type") == subscriber_type)
    groups = departures.groupBy("start_hour", "start_station_name", "subscriber_type").agg(
        _count_rows("trip_freq")
    )
    ranked = top_k(
        groups,
        k,
        [
            F.desc("trip_freq"),
            F.asc_nulls_first("start_hour"),
            F.asc_nulls_first("start_station_name"),
            F.asc_nulls_first("subscriber_type"),
        ],
    )
    return ranked.select("start_hour", "start_station_name", "trip_freq", "subscriber_type")


def peak_casual_demand(trips: DataFrame, hours: Sequence[int] = PEAK_HOURS, k: int = 5) -> DataFrame:
    """:func:`peak_station_demand` for casual riders (``Customer``), ranked after the filter."""
    return peak_station_demand(trips, hours, k, subscriber_type="Customer")


# ------------------------------------------------------------ station regions


def station_count(stations: DataFrame) -> DataFrame:
    """``number_of_stations``: rows of the station table."""
    return stations.agg(_count_rows("number_of_stations"))


def stations_per_region(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` landmarks (regions) with the most stations; NULL is its own group."""
    per_region = stations.groupBy("landmark").agg(_count_rows("number_of_stations"))
    return top_k(
        per_region, k, [F.desc("number_of_stations"), F.asc_nulls_first("landmark")]
    ).select("landmark", "number_of_stations")


def _routes_with_landmarks(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip counts per (station ids, route) with the landmark of both ends.

    Trips collapse to one row per (start id, end id, start name, end name)
    before the two lookups, so the dimension joins see route counts, not
    trips. Inner joins drop routes with an unknown station id.
    """
    per_pair = trips.groupBy("start_station_id", "end_station_id", *ROUTE).agg(_count_rows("trips"))
    dim = stations.select("station_id", "landmark")
    start_dim = dim.select(
        F.col("station_id").alias("start_station_id"), F.col("landmark").alias("start_landmark")
    )
    end_dim = dim.select(
        F.col("station_id").alias("end_station_id"), F.col("landmark").alias("end_landmark")
    )
    return per_pair.join(start_dim, "start_station_id").join(end_dim, "end_station_id")


def _region_routes(
    trips: DataFrame, stations: DataFrame, same_region: bool, k: int, count_name: str
) -> DataFrame:
    routes = _routes_with_landmarks(trips, stations)
    start, end = F.col("start_landmark"), F.col("end_landmark")
    routes = routes.where(start.isNotNull() & end.isNotNull() & ((start == end) if same_region else (start != end)))
    keys = [*ROUTE, "start_landmark", "end_landmark"]
    grouped = routes.groupBy(*keys).agg(F.sum("trips").cast("long").alias(count_name))
    return top_k(grouped, k, [F.desc(count_name)] + [F.asc_nulls_first(c) for c in keys]).select(
        count_name, *keys
    )


def top_intra_region_routes(trips: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest routes whose two ends lie in the same region."""
    return _region_routes(trips, stations, True, k, "number_of_trips")


def top_cross_region_routes(trips: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest routes whose ends lie in different regions (commuter trips)."""
    return _region_routes(trips, stations, False, k, "number_of_commuter_trips")


def route_flow_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per route and UTC start hour over trips that start on a weekday, the input of a rebalancing plan."""
    weekday = trips.where(is_weekday("start_date"))
    return weekday.groupBy(*ROUTE, utc_hour("start_date").cast("int").alias("start_hour")).agg(_count_rows("trip_count"))


def two_leg_routes(trips: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` journeys A→B→C scored by the mean trip count of A→B and B→C.

    Legs need not share a rider or a time; A→B→A and self-loops count. The
    station between must have a name; the others may be NULL, and sort first. Only
    the ``k`` best incoming and ``k`` best outgoing routes of each via station
    can appear in the answer: if an incoming route A→B is not among B's k best
    (count, then start name), k other routes into B beat it with every
    continuation B→C, so every triple through it ranks below k others. The
    same holds for outgoing routes. Pairing only those candidates keeps at
    most k² triples per via station, instead of in-degree × out-degree, and
    the result is exact.
    """
    per_route = trips.groupBy(*ROUTE).agg(_count_rows("n"))
    first_legs = top_k_per_group(
        per_route.where(F.col(ROUTE[1]).isNotNull()).select(
            F.col(ROUTE[0]).alias("start_station_name"),
            F.col(ROUTE[1]).alias("via_station_name"),
            F.col("n").alias("n1"),
        ),
        k,
        ["via_station_name"],
        [F.desc("n1"), F.asc_nulls_first("start_station_name")],
    )
    second_legs = top_k_per_group(
        per_route.where(F.col(ROUTE[0]).isNotNull()).select(
            F.col(ROUTE[0]).alias("via_station_name"),
            F.col(ROUTE[1]).alias("end_station_name"),
            F.col("n").alias("n2"),
        ),
        k,
        ["via_station_name"],
        [F.desc("n2"), F.asc_nulls_first("end_station_name")],
    )
    triples = first_legs.join(second_legs, "via_station_name").select(
        "start_station_name",
        "via_station_name",
        "end_station_name",
        ((F.col("n1") + F.col("n2")).cast("double") / F.lit(2.0)).alias("commuter_trips_count"),
    )
    return top_k(
        triples,
        k,
        [
            F.desc("commuter_trips_count"),
            F.asc_nulls_first("start_station_name"),
            F.asc_nulls_first("via_station_name"),
            F.asc_nulls_first("end_station_name"),
        ],
    )


# ------------------------------------------------------------- dock snapshots


def _stations_by_snapshot(status: DataFrame, stations: DataFrame, predicate, count_name: str, k: int) -> DataFrame:
    per_station = status.where(predicate).groupBy("station_id").agg(_count_rows(count_name))
    named = per_station.join(stations.select("station_id", "name"), "station_id")
    return top_k(named, k, [F.desc(count_name), F.asc("station_id")]).select(
        "station_id", "name", count_name
    )


def top_empty_stations(status: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known stations with the most empty snapshots, on all days."""
    return _stations_by_snapshot(
        status, stations, F.col("bikes_available") == 0, "zero_bike_event_number", k
    )


def top_full_stations(status: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known stations with the most full snapshots, on all days."""
    return _stations_by_snapshot(
        status, stations, F.col("docks_available") == 0, "zero_dock_event_number", k
    )


def _snapshot_hours(status: DataFrame, predicate, day_test, count_name: str) -> DataFrame:
    return (
        status.where(predicate & day_test("time"))
        .groupBy(utc_hour("time").alias("hour"))
        .agg(_count_rows(count_name))
    )


def weekday_empty_hours(status: DataFrame, k: int | None = 10) -> DataFrame:
    """Hours of the day ranked by weekday empty snapshots, all stations."""
    hours = _snapshot_hours(status, F.col("bikes_available") == 0, is_weekday, "zero_bike_hour_freq")
    return top_k(hours, k, [F.desc("zero_bike_hour_freq"), F.asc("hour")])


def weekday_full_hours(status: DataFrame, k: int | None = 5) -> DataFrame:
    """Hours of the day ranked by weekday full snapshots, all stations."""
    hours = _snapshot_hours(status, F.col("docks_available") == 0, is_weekday, "zero_dock_hour_freq")
    return top_k(hours, k, [F.desc("zero_dock_hour_freq"), F.asc("hour")])


def weekend_empty_hours(status: DataFrame) -> DataFrame:
    """Empty snapshots per hour of the day on weekends, by hour."""
    hours = _snapshot_hours(status, F.col("bikes_available") == 0, is_weekend, "zero_bike_hour_freq")
    return hours.orderBy("hour")


def _station_hour_counts(status: DataFrame, stations: DataFrame, predicate, count_name: str) -> DataFrame:
    """Snapshot counts per (hour, station name) for known stations.

    Counted per (station id, hour) first, then named; ids that share a name
    merge in the second aggregate.
    """
    per_id = (
        status.where(predicate)
        .groupBy("station_id", utc_hour("time").alias("hour"))
        .agg(_count_rows("n"))
    )
    named = per_id.join(stations.select("station_id", "name"), "station_id")
    return named.groupBy("hour", "name").agg(F.sum("n").cast("long").alias(count_name))


def top_empty_station_hours(status: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (hour, station name) pairs by weekday empty snapshots, any hour."""
    counts = _station_hour_counts(
        status, stations, (F.col("bikes_available") == 0) & is_weekday("time"), "zero_bike_hour_freq"
    )
    return top_k(counts, k, [F.desc("zero_bike_hour_freq"), F.asc("hour"), F.asc_nulls_first("name")])


def station_snapshots_at_hour(
    status: DataFrame, stations: DataFrame, hours: Sequence[int] = (9, 18), k: int = 10
) -> DataFrame:
    """For each hour in ``hours``, the ``k`` station names with most weekday snapshots."""
    counts = _station_hour_counts(
        status, stations, is_weekday("time") & utc_hour("time").isin(*hours), "snapshot_count"
    )
    return top_k_per_group(
        counts, k, ["hour"], [F.desc("snapshot_count"), F.asc_nulls_first("name")]
    ).select("hour", "name", "snapshot_count")


def station_hour_availability(status: DataFrame) -> DataFrame:
    """Bikes available per (station id, hour) on weekdays: count, sum, mean, empty share."""
    return (
        status.where(is_weekday("time"))
        .groupBy("station_id", utc_hour("time").alias("hour"))
        .agg(
            _count_rows("snapshot_count"),
            F.sum("bikes_available").cast("long").alias("bikes_available_sum"),
            F.avg("bikes_available").cast("double").alias("bikes_available_avg"),
            (F.count_if(F.col("bikes_available") == 0).cast("double") / F.count(F.lit(1))).alias(
                "empty_share"
            ),
        )
    )


def unmatched_station_references(trips: DataFrame, status: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips or snapshots that have no station row.

    Each reference is counted per id first, then anti-joined with the
    dimension, so the anti-join sees one row per id and source.
    """
    known = stations.select("station_id").where(F.col("station_id").isNotNull())

    def per_id(df: DataFrame, column: str, source: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("station_id"))
            .agg(_count_rows("row_count"))
            .join(known, "station_id", "left_anti")
            .select(F.lit(source).alias("source"), "station_id", "row_count")
        )

    return (
        per_id(trips, "start_station_id", "trips.start")
        .unionByName(per_id(trips, "end_station_id", "trips.end"))
        .unionByName(per_id(status, "station_id", "status"))
    )


def station_outages(status: DataFrame) -> DataFrame:
    """Every outage of a station: a longest run of observations without bikes (``empty``) or docks (``full``).

    An outage ends with the station's next observation after the run, NULL if
    there is none yet. Rows of one station and time are one observation, an
    outage if any of them is. NULL counts say nothing. Runs are built within
    each day first, so a station that reports often is spread over tasks.
    """
    key = ["station_id", "kind"]
    # A station's day meets once, before its rows are split by kind; runs within the day are built where it lies.
    by_day = status.select(
        "station_id",
        F.col("time").alias("first"),
        utc_day_number("time").alias("day"),
        (F.col("bikes_available") == 0).alias("empty"),
        (F.col("docks_available") == 0).alias("full"),
    ).repartition(chunk_count(status), "station_id", "day")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("out")) for kind in ("empty", "full")])
    in_order = Window.partitionBy(*key, "day").orderBy("first")
    observations = (
        by_day.select("station_id", "day", "first", F.col("first").alias("last"), F.inline(kinds))
        .where(F.col("out").isNotNull())
        # Rows of one time share an answer, and only the first of them counts.
        .withColumn("out", F.max("out").over(in_order.rangeBetween(Window.currentRow, Window.currentRow)))
        .withColumn("n", (F.row_number().over(in_order) == F.rank().over(in_order)).cast("int"))
    )
    runs = observations
    for keys in ([*key, "day"], key):
        runs = merge_successive(runs, keys, lambda before: before("out") == F.col("out"), ["n"], ["out"])
    ended = F.lead("first").over(Window.partitionBy(*key).orderBy("first"))
    return (
        runs.withColumn("outage_end", ended)
        .where("out")
        .select(*key, F.col("first").alias("outage_start"), "outage_end", F.col("n").alias("observation_count"))
    )


def nearby_bikes_when_empty(status: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """How often the ``k`` nearest stations had bikes when a station had none on a weekday.

    An empty moment is a distinct time at which the station reports no bike. A
    neighbour covers it if its latest count at or before that time is above 0.
    Counts and moments are read as one sequence for each neighbour, in which
    every moment looks back to the count before it; busy stations are split
    over tasks.
    """
    places = stations.select(F.col("station_id").alias("id"), "lat", "long").dropna().distinct()
    neighbours = nearest(places, k)
    moments = (
        status.where((F.col("bikes_available") == 0) & is_weekday("time")).select("station_id", "time").distinct()
    )
    asked = moments.join(neighbours, F.col("station_id") == F.col("id")).select(
        "neighbour_id", "time", F.col("station_id").alias("asking"), "distance_km", F.lit(None).cast("long").alias("bikes")
    )
    counts = (
        status.where(F.col("bikes_available").isNotNull())
        .groupBy(F.col("station_id").alias("neighbour_id"), "time")
        .agg(F.max("bikes_available").alias("bikes"))
        .join(neighbours.select("neighbour_id").distinct(), "neighbour_id", "left_semi")
        # NULL sorts first, so a count comes before the moments of its time.
        .select("neighbour_id", "time", F.lit(None).cast("long").alias("asking"), F.lit(None).cast("double").alias("distance_km"), "bikes")
    )
    sequence = write_new_parquet(counts.union(asked), fresh_location(status.sparkSession, "neighbour-counts"))
    looked_up = keyed_last_before(sequence, ["neighbour_id"], ["time", "asking"], "bikes")
    return (
        looked_up.where(F.col("asking").isNotNull())
        .groupBy(F.col("asking").alias("station_id"), "neighbour_id")
        .agg(
            F.first("distance_km").alias("distance_km"),
            _count_rows("empty_moments"),
            F.count_if(F.col("last_before") > 0).alias("covered_moments"),
        )
    )


def station_demand_forecast(trips: DataFrame, days: int = 28) -> DataFrame:
    """Expected departures of every station in each hour of the last ``days`` days of the table.

    Only trips that start before those days teach the forecast. It is the
    station's average number of departures in that hour of the day, over days
    of the same kind (Monday to Friday, or weekend).
    """
    started = trips.select(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("at"))
    first, last = started.agg(F.min(utc_day_number("at")), F.max(utc_day_number("at"))).first()
    begin = 0 if last is None else last - days + 1
    learned = range(begin if first is None else first, begin)
    # Day 0 was a Thursday, so days 2 and 3 of each week from it are the weekend.
    weekend_days = sum(day % 7 in (2, 3) for day in learned)
    kinds = F.struct(is_weekend("at").alias("weekend"), utc_hour("at").alias("hour"))
    stations = (
        started.where((utc_day_number("at") < begin) & F.col("station_id").isNotNull())
        .groupBy("station_id", kinds.alias("kind"))
        .agg(_count_rows("departures"))
        # At most 48 entries for each station.
        .groupBy("station_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("kind", "departures"))).alias("departures"))
    )
    hours = F.transform(
        F.sequence(F.lit(begin * 24), F.lit((begin + days) * 24 - 1)),
        lambda hour: F.timestamp_micros(hour.cast("long") * MICROS_PER_HOUR),
    )
    of_kind = F.when(is_weekend("at"), F.lit(weekend_days)).otherwise(F.lit(len(learned) - weekend_days))
    expected = F.try_divide(F.try_element_at("departures", kinds).cast("double"), of_kind)
    return stations.select("station_id", "departures", F.explode(hours).alias("at")).select(
        "station_id", F.col("at").alias("hour_start"), F.coalesce(expected, F.lit(0.0)).alias("expected_departures")
    )
