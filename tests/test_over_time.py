"""Analyses over sequences of events against row-by-row replays. Events and trips are made up."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from actimetry.jobs import bikeshare, game_events
from actimetry.operators.queues import queue_numbers
from actimetry.plans import fleet, players

START = datetime(2024, 6, 1, tzinfo=timezone.utc)
EVENT = "topic string, partition int, offset long, event_time timestamp, Host string, item string, event_type string, item_type string"


def replay(events):
    """What a player's pieces go through, one event after the other."""
    pieces, wood, metal = {}, defaultdict(deque), defaultdict(deque)
    for _, partition, offset, at, host, item, kind, made_of in sorted(events, key=lambda e: (e[3], e[1], e[2])):
        if host is None or item is None:
            continue
        owner = (host, item)
        if (kind, made_of) == ("purchase", "wood"):
            pieces[partition, offset] = [host, item, at, None, None, None]
            wood[owner].append((partition, offset))
        elif (kind, made_of) == ("upgrade", "metal") and wood[owner]:
            piece = wood[owner].popleft()
            pieces[piece][3] = at
            metal[owner].append(piece)
        elif (kind, made_of) == ("ditch", "wood") and wood[owner]:
            pieces[wood[owner].popleft()][4:] = [at, "ditched"]
        elif (kind, made_of) == ("sell", "metal") and metal[owner]:
            pieces[metal[owner].popleft()][4:] = [at, "sold"]
    return {(*place, *piece) for place, piece in pieces.items()}


@pytest.mark.parametrize("chunks", [1, 7])
def test_item_journeys_equal_a_replay(spark, chunks):
    draw = random.Random(chunks)
    kinds = [("purchase", "wood"), ("upgrade", "metal"), ("sell", "metal"), ("ditch", "wood"), ("sell", "wood"), (None, None)]
    events = []
    for i in range(400):
        host = draw.choice(["busy", "busy", "busy", "b", None])
        at = START + timedelta(minutes=draw.randrange(300))
        events.append(("events", i % 3, i, at, host, draw.choice(["sword", "shield", None]), *draw.choice(kinds)))
    found = players.item_journeys(spark.createDataFrame(events, EVENT), chunks)
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert {tuple(utc(v) if isinstance(v, datetime) else v for v in r) for r in found.collect()} == replay(events)


def test_departures_from_an_empty_queue_have_no_number(spark):
    steps = [-1, 1, -1, -1, 1, 1, -1, -1, -1, 1]
    rows = spark.createDataFrame([("k", i, s) for i, s in enumerate(steps)], "k string, i int, step int")
    for chunks in (1, 4):
        found = {r.i: r.number for r in queue_numbers(rows, ["k"], ["i"], "step", chunks).collect()}
        assert [found[i] for i in range(10)] == [None, 1, 1, None, 2, 3, 2, 3, None, 4]


def test_trips_under_way_equal_a_count_by_minute(spark):
    draw = random.Random(1)
    trips = []
    for i in range(150):
        start = START + timedelta(minutes=draw.randrange(3 * 1440))
        end = draw.choice([None, start, start + timedelta(minutes=draw.choice([5, 60, 3000]))])
        trips.append((i, start, end))
    found = fleet.trips_under_way(spark.createDataFrame(trips, "trip_id long, start_date timestamp, end_date timestamp"))
    rows = {r.trip_date: r for r in found.collect()}
    days = {t[1].date() for t in trips}
    assert set(rows) == days
    for day in days:
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        minutes = [midnight + timedelta(minutes=m) for m in range(1440)]
        counts = [sum(e is not None and s <= at < e for _, s, e in trips) for at in minutes]
        row = rows[day]
        assert row.peak_trips == max(counts)
        assert row.peak_at.astimezone(timezone.utc) == minutes[counts.index(max(counts))]
        assert row.mean_trips == pytest.approx(sum(counts) / 1440)


def test_percentiles_of_merged_days(spark, sf_medium, scratch):
    trips = spark.read.parquet(f"{sf_medium}/bike_trips.parquet")
    daily = fleet.store_daily_durations(trips, f"{scratch}/daily")
    # Any period of whole days, here of 45.
    period = F.floor(F.unix_date("trip_date") / 45)
    merged = fleet.duration_percentiles(daily.withColumn("period", period), "period").collect()
    durations = defaultdict(list)
    for r in trips.select(F.floor(F.unix_seconds("start_date") / (45 * 86400)).alias("p"), "duration_sec").collect():
        if r.duration_sec is not None:
            durations[r.p].append(r.duration_sec)
    assert {r.period for r in merged} == set(durations)
    for r in merged:
        of, p = durations[r.period], r.percent / 100
        assert r.trip_count == len(of) and r.duration_sec in of
        assert sum(d < r.duration_sec for d in of) / len(of) <= p + 0.01
        assert sum(d <= r.duration_sec for d in of) / len(of) >= p - 0.01


def test_new_jobs_run_on_odd_tables(spark, data_root):
    for job in (bikeshare.trip_duration_percentiles, game_events.game_item_journeys):
        assert job(spark, f"{data_root}/odd").count() > 0
