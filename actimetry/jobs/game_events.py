"""Game-event jobs over the ``game_requests`` log and the ``game_messages`` topic archive.

Jobs that store datasets or catalog tables write them under a new folder of
the session's ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from actimetry.plans import game_events as g
from actimetry.plans import players
from actimetry.sinks.datasets import describe_table
from actimetry.sinks.locations import fresh_location
from actimetry.sinks.topics import publish_messages
from actimetry.sources.tables import GAME_MESSAGES, GAME_REQUESTS, read_table, table_path
from actimetry.sources.topics import read_topic

EVENTS_TOPIC = "events"
EVENT_TABLE = "game_events"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, EVENTS_TOPIC, parquet_path=table_path(folder, GAME_MESSAGES))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return g.timed_events(_log(spark, folder))


def _stored_once(spark: SparkSession, events: DataFrame) -> DataFrame:
    """``events`` written and read back, for jobs that both publish and return them."""
    path = fresh_location(spark, "emitted-events")
    events.write.parquet(path)
    return spark.read.parquet(path)


def game_event_logging(spark: SparkSession, folder: str) -> DataFrame:
    """Events emitted by the logged requests, also published as JSON messages to a new events-topic archive."""
    events = _stored_once(spark, g.requests_to_events(read_table(spark, folder, GAME_REQUESTS)))
    publish_messages(
        g.event_messages(events), EVENTS_TOPIC, parquet_path=fresh_location(spark, "events-topic")
    )
    return events


def game_simple_event_logging(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the two-route API variant, also published to a new events-topic archive."""
    events = _stored_once(spark, g.requests_to_simple_events(read_table(spark, folder, GAME_REQUESTS)))
    publish_messages(
        g.event_messages(events), EVENTS_TOPIC, parquet_path=fresh_location(spark, "events-topic")
    )
    return events


def game_events_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The six event columns of every message that is one JSON object."""
    return g.decode_events(_log(spark, folder))


def game_events_enrich_land(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every event and overwrite a new all-events dataset; returns it read back."""
    return g.land_enriched_events(_log(spark, folder), fresh_location(spark, "all_events"))


def game_events_all_keys_land(spark: SparkSession, folder: str) -> DataFrame:
    """Store every event with all payload keys of the topic as columns; returns them read back."""
    # A session of its own leaves the caller's settings alone.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return g.land_all_keys(_log(exact, folder), fresh_location(spark, "all_keys"))


def game_events_split_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched events of each type as its own dataset under a new folder; returns them read back."""
    events = g.enrich_events(g.timed_events(_log(spark, folder)))
    return g.split_events_by_type(events, fresh_location(spark, "event_types"))


def game_non_default_events_land(spark: SparkSession, folder: str) -> DataFrame:
    """Store every event whose type is not exactly ``default`` in a new dataset; returns it read back."""
    return g.land_non_default_events(_log(spark, folder), fresh_location(spark, "non_default_events"))


def _fresh_database(spark: SparkSession) -> str:
    """A new catalog database whose files live in the shared output folder."""
    name = f"actimetry_{uuid.uuid4().hex[:12]}"
    location = fresh_location(spark, name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def game_event_table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every event as external table ``game_events`` in a new catalog database; returns its rows."""
    database = _fresh_database(spark)
    return g.publish_event_table(
        _log(spark, folder), f"{database}.{EVENT_TABLE}", fresh_location(spark, EVENT_TABLE)
    )


def game_events_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the event table, then list its columns and types in order."""
    database = _fresh_database(spark)
    name = f"{database}.{EVENT_TABLE}"
    g.publish_event_table(_log(spark, folder), name, fresh_location(spark, EVENT_TABLE))
    return describe_table(spark, name)


def distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players (``Host``), NULL kept as one row."""
    return g.distinct_hosts(_events(spark, folder))


def host_events(spark: SparkSession, folder: str, host: str = g.DEFAULT_HOST) -> DataFrame:
    """All events of player ``host`` (exact match), repeats kept."""
    return g.host_events(_events(spark, folder), host)


def host_event_count(spark: SparkSession, folder: str, host: str = g.DEFAULT_HOST) -> DataFrame:
    """``event_count``: events of player ``host``."""
    return g.host_event_count(_events(spark, folder), host)


def host_event_types(spark: SparkSession, folder: str, host: str = g.DEFAULT_HOST) -> DataFrame:
    """Distinct ``event_type`` values of player ``host``, NULL kept."""
    return g.host_event_types(_events(spark, folder), host)


def host_items(spark: SparkSession, folder: str, host: str = g.DEFAULT_HOST) -> DataFrame:
    """Distinct ``(item, item_type)`` pairs of player ``host``, ``(NULL, NULL)`` included."""
    return g.host_items(_events(spark, folder), host)


def event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each column of the event table (see :mod:`actimetry.operators.profile`)."""
    return g.event_profile(_events(spark, folder))


def activity_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Events per (player, action, item, item type), leaving out events with a NULL in any of them."""
    return g.activity_frequency(_events(spark, folder))


def player_summaries_from_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """What each player did, by SQL over the landed all-events dataset (landed first, so the job stands alone)."""
    path = fresh_location(spark, "all_events")
    g.land_enriched_events(_log(spark, folder), path)
    return g.player_summaries(spark, path)


def game_player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's sessions of play, with pauses of at most 30 minutes."""
    return g.player_sessions(g.message_events(_log(spark, folder)), gap_minutes=30)


def game_event_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Messages holding each top-level key, over messages that are one JSON object."""
    return g.key_inventory(_log(spark, folder))


def game_delete_application(spark: SparkSession, folder: str) -> DataFrame:
    """The event log after deletes take effect: producer retries, deletes and the actions they cancel are removed."""
    log = _log(spark, folder)
    return g.apply_deletes(g.without_retries(g.message_events(log), log))


def game_event_no_cache_text(spark: SparkSession, folder: str) -> DataFrame:
    """Message text with ``Cache-Control`` set to ``no-cache``, every other payload key kept."""
    return g.no_cache_messages(_log(spark, folder))


def game_delete_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every delete of a player's item, the action it cancelled, if any; producer retries don't count."""
    # Only events that take part, and the columns the audit reads, are stored.
    log = _log(spark, folder)
    events = g.item_events(g.message_events(log)).drop("Accept", "User_Agent")
    return g.delete_audit(g.stage_events(g.without_retries(events, log)))


def game_item_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Every wooden item bought, with its upgrade and how and when it left the player."""
    return players.item_journeys(g.message_events(_log(spark, folder)))


def game_player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each date's new players are active again on later days."""
    return players.player_retention(g.message_events(_log(spark, folder)))
