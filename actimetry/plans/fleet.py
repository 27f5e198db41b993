"""Where the bikes are: trips under way, bikes carried between stations, and how long trips take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actimetry.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day_number
from actimetry.sinks.datasets import write_new_parquet

#: Size of a duration sketch. Its quantiles are off by less than 0.4 per cent of the trips, nearly always.
SKETCH_SIZE = 1_000


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date with a trip start, how many trips were under way at once: the peak, its first moment, and the mean.

    A trip is under way from its start up to its end, exclusive; trips that
    don't end after their start never are. Starts and ends are summed per moment
    before anything is ordered, and each date is swept on its own from the number that the
    dates before leave behind, so no task sees all trips.
    """
    day = lambda at: utc_day_number(at).alias("day")
    real = trips.where(F.col("end_date") > F.col("start_date"))
    changes = (
        real.select(F.explode(F.array(
            F.struct(F.col("start_date").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("end_date").alias("at"), F.lit(-1).alias("change")),
        )).alias("moment"))
        .groupBy("moment.at")
        .agg(F.sum("moment.change").alias("change"))
        .select(day("at"), F.unix_micros("at").alias("at"), "change")
    )
    # One row per date; the running sum over the calendar is the only unsplit step.
    dates = changes.groupBy("day").agg(F.sum("change").alias("change")).union(
        trips.select(day("start_date"), F.lit(0).cast("long")).distinct()
    ).groupBy("day").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    opening = dates.select("day", F.coalesce(before, F.lit(0)).alias("change")).join(
        trips.select(day("start_date")).distinct(), "day"
    )
    midnight = opening.select("day", (F.col("day") * MICROS_PER_DAY).alias("at"), "change")
    moments = midnight.union(changes.join(opening.select("day"), "day").select("day", "at", "change"))
    moments = moments.groupBy("day", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = (F.col("day") + 1) * MICROS_PER_DAY - F.col("at")
    return (
        moments.withColumn("trips", F.sum("change").over(so_far))
        .groupBy("day")
        .agg(
            F.max(F.struct("trips", (-F.col("at")).alias("earliest"))).alias("peak"),
            (F.sum(F.col("change") * left) / MICROS_PER_DAY).alias("mean_trips"),
        )
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("trip_date"),
            F.col("peak.trips").alias("peak_trips"),
            F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
            "mean_trips",
        )
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """How often bikes were carried from one station to another between two of their trips.

    A bike was carried if its next trip starts elsewhere than the last one
    ended. Pairs of trips that overlap, or whose first has no end, tell nothing.
    """
    by_bike = Window.partitionBy("bike_number").orderBy("start_date", "trip_id")
    idle = F.unix_micros("start_date") - F.unix_micros("left_at")
    moves = (
        trips.where(F.col("bike_number").isNotNull())
        .select(
            "bike_number",
            "start_date",
            F.lag("end_station_id").over(by_bike).alias("from_station_id"),
            F.col("start_station_id").alias("to_station_id"),
            F.lag("end_date").over(by_bike).alias("left_at"),
        )
        .where((F.col("from_station_id") != F.col("to_station_id")) & (F.col("start_date") >= F.col("left_at")))
    )
    # Per bike first, so that distinct bikes need no second pass over all moves.
    per_bike = moves.groupBy("from_station_id", "to_station_id", "bike_number").agg(
        F.count(F.lit(1)).alias("moves"), F.sum(idle).alias("idle")
    )
    return per_bike.groupBy("from_station_id", "to_station_id").agg(
        F.sum("moves").alias("move_count"),
        F.count(F.lit(1)).alias("bike_count"),
        (F.sum("idle") / F.sum("moves") / MICROS_PER_HOUR).alias("mean_idle_hours"),
    )


def store_daily_durations(trips: DataFrame, path: str) -> DataFrame:
    """Store one small summary of trip durations per UTC start date as a new dataset; returns it read back."""
    timed = trips.where(F.col("duration_sec").isNotNull())
    daily = timed.groupBy(utc_day_number("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.kll_sketch_agg_bigint("duration_sec", F.lit(SKETCH_SIZE)).alias("durations"),
    )
    date = F.date_from_unix_date(F.col("day").cast("int")).alias("trip_date")
    return write_new_parquet(daily.select(date, "trip_count", "durations"), path)


def duration_percentiles(daily: DataFrame, period: str, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Trip durations at ``percents`` for each value of the column ``period`` of ``daily``, from the summaries alone.

    ``daily`` has the columns of :func:`store_daily_durations`. Each duration is that of a trip.
    """
    merged = daily.groupBy(period).agg(
        F.sum("trip_count").alias("trip_count"), F.kll_merge_agg_bigint("durations").alias("durations")
    )
    found = [
        F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_bigint("durations", F.lit(p / 100)).alias("duration_sec"))
        for p in percents
    ]
    found_each = merged.select(period, "trip_count", F.explode(F.array(*found)).alias("found"))
    return found_each.select(period, "found.percent", "trip_count", "found.duration_sec")
