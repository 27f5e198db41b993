"""What players do over time: the way of every item, and whether players come back.

Both take the events of :func:`actimetry.plans.game_events.message_events`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actimetry.functions.timeparts import utc_day_number
from actimetry.operators.queues import queue_numbers
from actimetry.sinks.locations import fresh_location

PLACE = ("partition", "offset")
OWNER = ["Host", "item"]
ORDER = ["event_time", "topic", *PLACE]


def item_journeys(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row for every wooden item bought, with the times of its upgrade and its end.

    Every player and kind of item is followed on its own. An upgrade turns the wooden piece bought
    first, of those held, into metal. A ditch takes the wooden piece bought
    first, a sale the metal piece upgraded first. Events that find no
    such piece have no effect. ``ending`` is ``sold`` or ``ditched``, NULL for a piece still held.
    """
    kind = F.concat_ws(" ", "event_type", "item_type")
    moves = events.where(
        F.col("Host").isNotNull() & F.col("item").isNotNull()
        & F.col("event_type").isNotNull() & F.col("item_type").isNotNull()
        & kind.isin("purchase wood", "upgrade metal", "sell metal", "ditch wood")
    ).select(*OWNER, *ORDER, "event_type")
    path = fresh_location(events.sparkSession, "item-moves")
    moves.write.parquet(path)
    moves = events.sparkSession.read.parquet(path)

    def numbered(rows: DataFrame, arrival: str) -> DataFrame:
        step = F.when(F.col("event_type") == arrival, 1).otherwise(-1)
        return queue_numbers(rows.withColumn("step", step), OWNER, ORDER, "step", chunks).where(F.col("number").isNotNull())

    wood = numbered(moves.where(F.col("event_type") != "sell"), "purchase")
    upgrades = wood.where(F.col("event_type") == "upgrade").select(*moves.columns)
    metal = numbered(moves.where(F.col("event_type") == "sell").union(upgrades), "upgrade")

    def met(rows: DataFrame, kind: str, *columns: Column) -> DataFrame:
        return rows.where(F.col("event_type") == kind).select(*OWNER, *columns)

    at, number = F.col("event_time"), F.col("number")
    sales = met(metal, "sell", number.alias("metal_number"), at.alias("sold_at"))
    upgraded = met(metal, "upgrade", number.alias("metal_number"), *PLACE, at.alias("upgraded_at"))
    lives = upgraded.join(sales, [*OWNER, "metal_number"], "left")
    # The wooden piece that each upgrade took.
    lives = lives.join(met(wood, "upgrade", *PLACE, number.alias("number")), [*OWNER, *PLACE]).drop(*PLACE, "metal_number")
    bought = met(wood, "purchase", number.alias("number"), *PLACE, at.alias("purchased_at"))
    ditched = met(wood, "ditch", number.alias("number"), at.alias("ditched_at"))
    journeys = bought.join(lives, [*OWNER, "number"], "left").join(ditched, [*OWNER, "number"], "left")
    return journeys.select(
        *PLACE,
        *OWNER,
        "purchased_at",
        "upgraded_at",
        F.coalesce("sold_at", "ditched_at").alias("ended_at"),
        F.when(F.col("sold_at").isNotNull(), "sold").when(F.col("ditched_at").isNotNull(), "ditched").alias("ending"),
    )


def player_retention(events: DataFrame) -> DataFrame:
    """Of the players first seen on a date, how many are active so many days later.

    Dates are UTC dates of the message time. Days on which none of them is active have no row.
    """
    days = events.where(F.col("Host").isNotNull()).select("Host", utc_day_number("event_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("Host"))
    active = (
        days.withColumn("first", first)
        .groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_since"))
        .agg(F.count(F.lit(1)).alias("active_players"))
    )
    # On the first day all of them are active.
    new = F.max(F.when(F.col("days_since") == 0, F.col("active_players"))).over(Window.partitionBy("first"))
    return active.withColumn("new_players", new).select(
        F.date_from_unix_date(F.col("first").cast("int")).alias("first_date"),
        "days_since",
        "new_players",
        "active_players",
        (F.col("active_players") / F.col("new_players")).alias("retained_share"),
    )
