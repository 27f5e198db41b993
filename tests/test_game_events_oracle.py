"""Game-event jobs against DuckDB statements on the stored request log and topic."""

import pytest

from actimetry.jobs import game_events as jobs
from actimetry.jobs import oracle_sql

NAMES = [
    "game_events_decode",
    "game_event_table_publish",
    "game_events_enrich_land",
    "game_events_split_by_type",
    "game_non_default_events_land",
    "distinct_hosts",
    "host_events",
    "host_event_count",
    "host_event_types",
    "host_items",
    "activity_frequency",
    "event_profile",
    "game_event_key_inventory",
    "game_event_logging",
    "game_simple_event_logging",
    "game_delete_application",
    "game_delete_audit",
    "game_player_sessions",
    "game_player_retention",
]


def test_describe_lists_table_columns(spark, sf_small):
    rows = [tuple(r) for r in jobs.game_events_describe(spark, sf_small).orderBy("ordinal").collect()]
    assert rows == [
        (1, "Accept", "string"),
        (2, "Host", "string"),
        (3, "User-Agent", "string"),
        (4, "event_type", "string"),
        (5, "item", "string"),
        (6, "item_type", "string"),
        (7, "timestamp", "string"),
    ]
