"""Sinks: new datasets, overwrites, CSV exports, partitioned splits and catalog tables."""

import json
import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from actimetry.plans import bikeshare as b
from actimetry.plans import game_events as g
from actimetry.sinks.datasets import create_external_table, describe_table, export_csv, overwrite_parquet, write_new_parquet
from actimetry.sinks.locations import fresh_location
from actimetry.sinks.topics import publish_messages
from actimetry.sources.topics import read_topic
from tests.test_message_cases import envelope


def test_new_dataset_refuses_an_existing_path(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "out")
    assert write_new_parquet(df, path).count() == 3
    with pytest.raises(AnalysisException):
        write_new_parquet(df, path)


def test_overwrite_replaces(spark, scratch):
    path = os.path.join(scratch, "out")
    overwrite_parquet(spark.range(5), path)
    assert overwrite_parquet(spark.range(2), path).count() == 2


def test_csv_export_in_order_with_cap(spark, scratch):
    df = spark.createDataFrame([(i, float(10 - i)) for i in range(10)], "id bigint, h double")
    back = export_csv(df, os.path.join(scratch, "csv"), ["h", "id"], max_rows=4)
    assert [r.id for r in back.collect()] == [9, 8, 7, 6]
    with pytest.raises(AnalysisException):
        export_csv(df, os.path.join(scratch, "csv"), ["h"])


def test_weekday_trip_hours_export_round_trip(spark, sf_small):
    trips = spark.read.parquet(f"{sf_small}/bike_trips.parquet")
    back = b.export_weekday_trip_hours(trips, fresh_location(spark, "test-export"))
    want = b.weekday_trip_hours(trips)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    assert back.schema == want.schema


def _events(spark, types):
    # Made-up events of the given types.
    values = [json.dumps({"Host": "h", "event_type": t, "item": "sword", "item_type": "wood"}) for t in types]
    return g.enrich_events(g.timed_events(envelope(spark, values, topic="events")))


def test_split_by_type_overwrites_every_subset(spark, scratch):
    root = os.path.join(scratch, "types")
    first = g.split_events_by_type(_events(spark, ["purchase", "sell", "delete", "purchase_sword", "default"]), root)
    assert sorted(r.dataset for r in first.collect()) == ["default_hits", "purchases", "sales"]
    second = g.split_events_by_type(_events(spark, ["upgrade"]), root)
    assert [r.dataset for r in second.collect()] == ["upgrades"]
    for name in g.TYPE_DATASETS.values():
        assert os.path.isdir(os.path.join(root, f"dataset={name}"))
    assert spark.read.parquet(os.path.join(root, "dataset=sales")).count() == 0
    third = g.split_events_by_type(_events(spark, ["delete"]), root)
    assert third.count() == 0
    for name in g.TYPE_DATASETS.values():
        assert spark.read.parquet(os.path.join(root, f"dataset={name}")).count() == 0


def test_catalog_table_fails_when_it_exists(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([("a", "b")], "`User-Agent` string, x string")
    create_external_table(df, name, os.path.join(scratch, "table"))
    assert [tuple(r) for r in describe_table(spark, name).collect()] == [(1, "User-Agent", "string"), (2, "x", "string")]
    with pytest.raises(AnalysisException):
        create_external_table(df, name, os.path.join(scratch, "table2"))
    spark.sql(f"DROP TABLE {name}")


def test_publish_then_read_topic(spark, scratch):
    requests = spark.createDataFrame(
        [(1, None, "GET", "/", {"Host": "h"}), (2, None, "DELETE", "/ditch_a_wooden_sword", {"Host": "h"})],
        "request_id bigint, ts timestamp, method string, path string, headers map<string,string>",
    )
    path = os.path.join(scratch, "topic")
    publish_messages(g.event_messages(g.requests_to_events(requests)), "events", parquet_path=path)
    log = read_topic(spark, "events", parquet_path=path)
    events = sorted((r.event_type, r.item) for r in g.decode_events(log).collect())
    assert events == [("default", None), ("delete", "sword")]
    with pytest.raises(ValueError):
        read_topic(spark, "events")
