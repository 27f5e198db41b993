"""End-to-end pipeline on two small made-up request workloads, with results worked out by hand.

Requests are logged, turned into events, published to a topic archive, read
back, enriched, split by type, filtered, published and summarised.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from actimetry.plans import game_events as g
from actimetry.sinks.topics import publish_messages
from actimetry.sources.topics import read_topic

REQUEST = "request_id bigint, ts timestamp, method string, path string, headers map<string,string>"

# Made up for this test: three players, (player, path, requests), all GET.
WORKLOAD = [
    ("ada.players.example", "/", 2),
    ("ada.players.example", "/purchase_a_wooden_shield", 5),
    ("ada.players.example", "/sell_a_metal_shield", 1),
    ("bo.players.example", "/purchase_a_wooden_sword", 7),
    ("bo.players.example", "/ditch_a_wooden_sword", 6),
    ("cy.players.example", "/upgrade_to_metal_shield", 8),
    ("cy.players.example", "/", 1),
]


@pytest.fixture()
def workload_log(spark, scratch):
    rows, i = [], 0
    for host, path, n in WORKLOAD:
        for _ in range(n):
            i += 1
            headers = {"Host": host, "Accept": "*/*", "User-Agent": "LoadTester/2.3"}
            rows.append((i, None, "GET", path, headers))
    requests = spark.createDataFrame(rows, REQUEST)
    topic = os.path.join(scratch, "events-topic")
    publish_messages(g.event_messages(g.requests_to_events(requests)), "events", parquet_path=topic)
    return read_topic(spark, "events", parquet_path=topic)


def test_workload_counts(spark, scratch, workload_log):
    events = g.timed_events(workload_log)
    assert events.count() == 30
    frequency = [tuple(r) for r in g.activity_frequency(events).collect()]
    assert frequency == [
        ("ada.players.example", "purchase", "shield", "wood", 5),
        ("ada.players.example", "sell", "shield", "metal", 1),
        ("bo.players.example", "ditch", "sword", "wood", 6),
        ("bo.players.example", "purchase", "sword", "wood", 7),
        ("cy.players.example", "upgrade", "shield", "metal", 8),
    ]
    assert g.land_enriched_events(workload_log, os.path.join(scratch, "all_events")).count() == 30
    split = g.split_events_by_type(g.enrich_events(events), os.path.join(scratch, "types"))
    assert Counter(r.dataset for r in split.collect()) == Counter(
        {"purchases": 12, "upgrades": 8, "sales": 1, "ditch": 6, "default_hits": 3}
    )
    assert g.land_non_default_events(workload_log, os.path.join(scratch, "non_default")).count() == 27
    hosts = {"ada.players.example": 8, "bo.players.example": 13, "cy.players.example": 9}
    assert {host: g.host_event_count(events, host).first()[0] for host in hosts} == hosts
    assert sorted(r.host for r in g.distinct_hosts(events).collect()) == sorted(hosts)


def test_deletes_cancel_the_latest_open_action(spark, scratch):
    # Made up for this test: one player who buys two shields and a sword, then takes things back.
    sequence = [
        ("DELETE", "/purchase_a_wooden_shield"),
        ("GET", "/purchase_a_wooden_shield"),
        ("GET", "/purchase_a_wooden_shield"),
        ("GET", "/purchase_a_wooden_sword"),
        ("DELETE", "/ditch_a_wooden_shield"),
        ("GET", "/sell_a_metal_shield"),
    ]
    headers = {"Host": "dee.players.example", "Accept": "*/*"}
    requests = spark.createDataFrame(
        [(i, None, method, path, headers) for i, (method, path) in enumerate(sequence)], REQUEST
    )
    topic = os.path.join(scratch, "topic")
    publish_messages(g.event_messages(g.requests_to_events(requests)), "events", parquet_path=topic)
    log = read_topic(spark, "events", parquet_path=topic)
    # The first delete finds nothing; the second takes back the later of the two shields.
    events = g.message_events(log.withColumn("timestamp", F.timestamp_seconds(F.col("offset"))))
    remaining = g.apply_deletes(events, chunks=2).orderBy("offset").collect()
    assert [(r.offset, r.event_type, r.item) for r in remaining] == [
        (1, "purchase", "shield"), (3, "purchase", "sword"), (5, "sell", "shield")
    ]
    audit = {r.offset: r.cancelled_offset for r in g.delete_audit(events, chunks=2).collect()}
    assert audit == {0: None, 4: 2}


def test_summaries_from_landed_events_match_the_topic(spark, scratch, workload_log):
    landed = g.land_enriched_events(workload_log, os.path.join(scratch, "landed"))
    from_topic = g.timed_events(workload_log)
    for summary in (g.activity_frequency, g.distinct_hosts, g.event_profile):
        assert sorted(map(tuple, summary(landed).collect())) == sorted(map(tuple, summary(from_topic).collect()))
    host = "bo.players.example"
    assert g.host_event_count(landed, host).first()[0] == g.host_event_count(from_topic, host).first()[0] == 13
    summaries = {r.Host: r for r in g.player_summaries(spark, os.path.join(scratch, "landed")).collect()}
    ada = summaries["ada.players.example"]
    assert (ada.event_count, ada.event_types) == (8, ["default", "purchase", "sell"])
    assert [tuple(x) for x in ada["items"]] == [(None, None), ("shield", "metal"), ("shield", "wood")]
    assert [tuple(x) for x in ada.activities] == [("purchase", "shield", "wood", 5), ("sell", "shield", "metal", 1)]
