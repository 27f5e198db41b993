"""UTC clock parts of timestamps, independent of the session time zone.

Spark's ``hour``, ``dayofweek`` and ``cast(... as string)`` read the session
time zone. The analyses here are defined on UTC clock time, so these helpers
work from ``unix_micros`` (an absolute instant) with integer arithmetic. They
stay plain Catalyst expressions and compile into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Day numbers as Spark's dayofweek gives them: 1 is Sunday, 7 is Saturday.
WEEKDAYS = (2, 3, 4, 5, 6)
WEEKEND_DAYS = (1, 7)


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds since UTC midnight, 0 to 86_399_999_999."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 in UTC (floor division, also before 1970)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC clock, 0 to 23, as int."""
    return F.floor(micros_of_day(ts) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Minute of the UTC clock, 0 to 59, as int."""
    return F.pmod(F.floor(micros_of_day(ts) / F.lit(MICROS_PER_MINUTE)), F.lit(60)).cast("int")


def fractional_hour(ts: Column | str) -> Column:
    """``hour + minute / 60`` of the UTC clock as a double; seconds are ignored."""
    return utc_hour(ts).cast("double") + utc_minute(ts).cast("double") / F.lit(60.0)


def seconds_of_day(ts: Column | str) -> Column:
    """UTC clock time in seconds since midnight, keeping the fraction (double)."""
    return micros_of_day(ts).cast("double") / F.lit(float(MICROS_PER_SECOND))


def clock_seconds(hh: int, mm: int, ss: float) -> float:
    """A clock time written as hours, minutes and seconds, in seconds since midnight."""
    return hh * 3600.0 + mm * 60.0 + ss


def utc_day_of_week(ts: Column | str) -> Column:
    """Day of the week in UTC with Spark's numbering: 1 Sunday ... 7 Saturday.

    Day 0 of the epoch (1970-01-01) was a Thursday, which is day 5.
    """
    return (F.pmod(utc_day_number(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def is_weekday(ts: Column | str) -> Column:
    """True for Monday to Friday (UTC); NULL for a NULL timestamp."""
    return utc_day_of_week(ts).isin(*WEEKDAYS)


def is_weekend(ts: Column | str) -> Column:
    """True for Saturday and Sunday (UTC); NULL for a NULL timestamp."""
    return utc_day_of_week(ts).isin(*WEEKEND_DAYS)


def utc_text(ts: Column | str) -> Column:
    """Instant as UTC text ``YYYY-MM-DD hh:mm:ss`` plus ``.fraction`` when non-zero.

    The fraction keeps no trailing zeros, which is also how Spark prints a
    timestamp cast to string in a UTC session.
    """
    day = utc_day_number(ts)
    of_day = micros_of_day(ts)
    hour = F.floor(of_day / F.lit(MICROS_PER_HOUR))
    minute = F.pmod(F.floor(of_day / F.lit(MICROS_PER_MINUTE)), F.lit(60))
    second = F.pmod(F.floor(of_day / F.lit(MICROS_PER_SECOND)), F.lit(60))
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    fraction_text = F.when(
        fraction == 0, F.lit("")
    ).otherwise(
        F.concat(F.lit("."), F.rtrim(F.lpad(fraction.cast("string"), 6, "0"), F.lit("0")))
    )
    return F.when(
        _col(ts).isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit(" "),
            F.concat_ws(":", *[F.lpad(part.cast("int").cast("string"), 2, "0") for part in (hour, minute, second)]),
            fraction_text,
        ),
    )
