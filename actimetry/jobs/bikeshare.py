"""Bike-share analyses over the ``bike_trips``, ``bike_stations`` and
``station_status`` tables of a folder. Parameters take their usual values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actimetry.plans import bikeshare as b
from actimetry.plans import fleet, station_network
from actimetry.sinks.locations import fresh_location
from actimetry.sources.tables import BIKE_STATIONS, BIKE_TRIPS, STATION_STATUS, read_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BIKE_TRIPS)


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BIKE_STATIONS)


def _status(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATION_STATUS)


def trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """``number_of_trips``: distinct non-NULL ``trip_id`` values."""
    return b.trip_count(_trips(spark, folder))


def trip_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether ``trip_id`` identifies trips: rows, distinct ids, NULL ids and the verdict."""
    return b.trip_key_check(_trips(spark, folder))


def trip_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """``earliest_start_date`` and ``latest_end_date`` over all trips (NULLs ignored)."""
    return b.trip_time_span(_trips(spark, folder))


def bike_count(spark: SparkSession, folder: str) -> DataFrame:
    """``number_of_bikes``: distinct non-NULL ``bike_number`` values."""
    return b.bike_count(_trips(spark, folder))


def station_count(spark: SparkSession, folder: str) -> DataFrame:
    """``number_of_stations``: rows of the station table."""
    return b.station_count(_stations(spark, folder))


def stations_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` landmarks (regions) with the most stations; NULL is its own group."""
    return b.stations_per_region(_stations(spark, folder), k=5)


def popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route, busiest first, then by the two names; all routes unless ``k``."""
    return b.popular_routes(_trips(spark, folder))


def longest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip whose ``duration_sec`` equals the maximum, with ``duration_hour``."""
    return b.longest_trips(_trips(spark, folder))


def roundtrip_count(spark: SparkSession, folder: str) -> DataFrame:
    """``total_roundtrips``: trips whose start and end station names are equal."""
    return b.roundtrip_count(_trips(spark, folder))


def top_roundtrip_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` station name pairs with the most round trips."""
    return b.top_roundtrip_stations(_trips(spark, folder), k=5)


def top_intra_region_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` busiest routes whose two ends lie in the same region."""
    return b.top_intra_region_routes(_trips(spark, folder), _stations(spark, folder), k=3)


def top_cross_region_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` busiest routes whose ends lie in different regions (commuter trips)."""
    return b.top_cross_region_routes(_trips(spark, folder), _stations(spark, folder), k=5)


def morning_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose start and end clock times both lie in the morning window."""
    return b.morning_trips(_trips(spark, folder))


def afternoon_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose start and end clock times both lie in the afternoon window."""
    return b.afternoon_trips(_trips(spark, folder))


def trips_by_rider_type(spark: SparkSession, folder: str) -> DataFrame:
    """Trips (non-NULL ``trip_id``) per ``subscriber_type``; NULL is its own group."""
    return b.trips_by_rider_type(_trips(spark, folder))


def weekday_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` start hours with the most weekday trips."""
    return b.weekday_peak_hours(_trips(spark, folder), k=5)


def weekday_trip_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday trips with fractional start and end hours, by start hour."""
    return b.weekday_trip_hours(_trips(spark, folder))


def weekday_trip_hours_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write :func:`weekday_trip_hours` as CSV files with a header, in start-hour order."""
    return b.export_weekday_trip_hours(_trips(spark, folder), fresh_location(spark, "weekday_trip_hours"))


def weekend_trip_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend trips with fractional start and end hours; order is free."""
    return b.weekend_trip_hours(_trips(spark, folder))


def weekday_trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday trips with ``trip_duration_min``, longest first."""
    return b.weekday_trip_durations(_trips(spark, folder))


def short_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of weekday trips lasting at most ``max_minutes`` minutes."""
    return b.short_trip_share(_trips(spark, folder), max_minutes=30)


def weekday_start_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of weekday trip start hours."""
    return b.weekday_start_histogram(_trips(spark, folder), bins=24)


def weekday_end_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of weekday trip end hours."""
    return b.weekday_end_histogram(_trips(spark, folder), bins=24)


def weekend_start_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of weekend trip start hours."""
    return b.weekend_start_histogram(_trips(spark, folder), bins=24)


def peak_station_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Top ``k`` (start hour, start station, rider type) groups of peak weekday departures."""
    return b.peak_station_demand(_trips(spark, folder), k=10)


def peak_casual_demand(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`peak_station_demand` for casual riders (``Customer``), ranked after the filter."""
    return b.peak_casual_demand(_trips(spark, folder), k=5)


def two_leg_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top ``k`` journeys A→B→C scored by the mean trip count of A→B and B→C."""
    return b.two_leg_routes(_trips(spark, folder), k=5)


def top_empty_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` known stations with the most empty snapshots, on all days."""
    return b.top_empty_stations(_status(spark, folder), _stations(spark, folder), k=5)


def top_full_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` known stations with the most full snapshots, on all days."""
    return b.top_full_stations(_status(spark, folder), _stations(spark, folder), k=5)


def weekday_empty_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the day ranked by weekday empty snapshots, all stations."""
    return b.weekday_empty_hours(_status(spark, folder), k=10)


def weekday_full_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the day ranked by weekday full snapshots, all stations."""
    return b.weekday_full_hours(_status(spark, folder), k=5)


def weekend_empty_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Empty snapshots per hour of the day on weekends, by hour."""
    return b.weekend_empty_hours(_status(spark, folder))


def top_empty_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Top ``k`` (hour, station name) pairs by weekday empty snapshots, any hour."""
    return b.top_empty_station_hours(_status(spark, folder), _stations(spark, folder), k=10)


def station_snapshots_at_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour in ``hours``, the ``k`` station names with most weekday snapshots."""
    return b.station_snapshots_at_hour(_status(spark, folder), _stations(spark, folder), hours=(9, 18), k=10)


def station_hour_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes available per (station id, hour) on weekdays: count, sum, mean, empty share."""
    return b.station_hour_availability(_status(spark, folder))


def unmatched_station_references(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids used by trips or snapshots that have no station row."""
    return b.unmatched_station_references(
        _trips(spark, folder), _status(spark, folder), _stations(spark, folder)
    )


def route_flow_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route and UTC start hour over trips that start on a weekday."""
    return b.route_flow_by_hour(_trips(spark, folder))


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every separate outage of a station, empty or full, with its start, end and observations."""
    return b.station_outages(_status(spark, folder))


def nearby_bikes_when_empty(spark: SparkSession, folder: str) -> DataFrame:
    """How often each station's three nearest neighbours had bikes when it had none on a weekday."""
    return b.nearby_bikes_when_empty(_status(spark, folder), _stations(spark, folder), k=3)


def station_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected departures of every station in each hour of the last four weeks, from the trips before them."""
    return b.station_demand_forecast(_trips(spark, folder), days=28)


def bikes_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way at once on each date: the peak, when it was first reached, and the mean."""
    return fleet.trips_under_way(_trips(spark, folder))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Between which stations bikes were carried rather than ridden, how often and after what pause."""
    return fleet.bike_relocations(_trips(spark, folder))


def trip_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and extreme trip durations of each month, from stored daily summaries."""
    daily = fleet.store_daily_durations(_trips(spark, folder), fresh_location(spark, "daily_durations"))
    month = F.trunc("trip_date", "month")
    return fleet.duration_percentiles(daily.withColumn("month_start", month), "month_start")


def station_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The share of traffic that flows through each station over chains of trips."""
    return station_network.flow_shares(_trips(spark, folder))


def station_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stations within which most trips stay, at least as good as grouping by city."""
    cities = _stations(spark, folder).select("station_id", F.col("landmark").alias("area"))
    return station_network.communities(_trips(spark, folder), cities)
