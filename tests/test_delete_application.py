"""Applying delete events, against a direct replay of the stack of actions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from actimetry.plans.game_events import apply_deletes, mark_cancelled_actions, message_events, without_retries
from actimetry.schemas import ENVELOPE

COLUMNS = (
    "topic string, partition int, offset bigint, event_time timestamp, Accept string, Host string, "
    "User_Agent string, event_type string, item string, item_type string, timestamp string"
)


def replay(rows):
    """Cancelled (partition, offset) pairs by replaying each player's stack in order."""
    stacks, cancelled = {}, set()
    ordered = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    for _topic, p, o, t, _a, host, _u, kind, item, item_type, _ts in ordered:
        if host is None or item is None or item_type is None:
            continue
        stack = stacks.setdefault((host, item, item_type), [])
        if kind in ("purchase", "upgrade", "sell", "ditch"):
            stack.append((p, o))
        elif kind == "delete" and stack:
            cancelled.add(stack.pop())
    return cancelled


def event(p, o, minute, host, kind, item="sword", item_type="wood"):
    # Made-up game events for the test.
    t = dt.datetime(2024, 6, 1, 12, 0) + dt.timedelta(minutes=minute)
    return ("events", p, o, t, "*/*", host, "agent", kind, item, item_type, t.isoformat(sep=" "))


def test_hand_built_sequence(spark):
    rows = [
        event(0, 1, 0, "a", "delete"),              # nothing to cancel yet
        event(0, 2, 1, "a", "purchase"),
        event(0, 3, 2, "a", "purchase"),
        event(0, 4, 3, "a", "delete"),              # cancels offset 3
        event(0, 5, 4, "a", "upgrade"),
        event(1, 1, 4, "a", "delete"),              # same minute, later partition: cancels offset 5
        event(0, 6, 5, "a", "delete"),              # cancels offset 2
        event(0, 7, 6, "a", "delete"),              # nothing left
        event(0, 8, 7, "a", "purchase", "shield"),  # another item, untouched
        event(0, 9, 8, "b", "delete", "shield"),    # another player
        event(0, 10, 9, None, "purchase"),          # no player: passes through
        event(0, 11, 9, "a", "default", None, None),
        event(0, 12, 10, "a", "purchase_sword", None, None),  # old shape
    ]
    events = spark.createDataFrame(rows, COLUMNS)
    marked = {(r.partition, r.offset): r.cancelled for r in mark_cancelled_actions(events, chunks=3).collect()}
    assert {k for k, v in marked.items() if v} == {(0, 3), (0, 5), (0, 2)} == replay(rows)
    kept = sorted((r.partition, r.offset) for r in apply_deletes(events, chunks=3).collect())
    assert kept == [(0, 8), (0, 10), (0, 11), (0, 12)]


@pytest.mark.parametrize("chunks", [1, 4, 16])
def test_random_sequences_with_one_hot_player(spark, chunks):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        host = "hot" if rng.random() < 0.6 else rng.choice(["x", "y", "z"])
        kind = rng.choice(["purchase", "upgrade", "delete", "delete", "sell", "ditch"])
        item = rng.choice(["sword", "shield"])
        rows.append(event(rng.randrange(3), i, rng.randrange(200), host, kind, item, "wood"))
    events = spark.createDataFrame(rows, COLUMNS)
    got = {(r.partition, r.offset) for r in mark_cancelled_actions(events, chunks).where(F.col("cancelled")).collect()}
    assert got == replay(rows)
    remaining = apply_deletes(events, chunks).count()
    deletes = sum(1 for r in rows if r[7] == "delete")
    assert remaining == len(rows) - deletes - len(got)


def replay_pairs(rows):
    """Delete (partition, offset) -> cancelled action (partition, offset) or None."""
    stacks, pairs = {}, {}
    for _topic, p, o, t, _a, host, _u, kind, item, item_type, _ts in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        if host is None or item is None or item_type is None:
            continue
        stack = stacks.setdefault((host, item, item_type), [])
        if kind in ("purchase", "upgrade", "sell", "ditch"):
            stack.append((p, o))
        elif kind == "delete":
            pairs[(p, o)] = stack.pop() if stack else None
    return pairs


@pytest.mark.parametrize("chunks", [1, 5])
def test_delete_audit_names_the_cancelled_action(spark, chunks):
    from actimetry.plans.game_events import delete_audit

    rng = random.Random(21)
    rows = []
    for i in range(500):
        host = "hot" if rng.random() < 0.7 else rng.choice(["x", "y"])
        kind = rng.choice(["purchase", "delete", "delete", "upgrade", "sell"])
        rows.append(event(rng.randrange(2), i, rng.randrange(150), host, kind, rng.choice(["sword", "shield"]), "wood"))
    events = spark.createDataFrame(rows, COLUMNS)
    got = {
        (r.partition, r.offset): (None if r.cancelled_offset is None else (r.cancelled_partition, r.cancelled_offset))
        for r in delete_audit(events, chunks).collect()
    }
    assert got == replay_pairs(rows)


def test_a_delete_sent_twice_is_one_delete(spark):
    # Made-up messages: (offset, seconds, text); offset 2 is stored twice.
    rows = [(1, 0.0, "buy"), (2, 60.0, "delete"), (2, 60.0, "delete"), (3, 61.9, "delete"), (4, 63.8, "delete"), (5, 66.0, "delete"), (6, 76.0, "buy"), (7, 77.0, None), (8, 77.0, None)]
    start = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [("events", 0, o, start + dt.timedelta(seconds=s), None if v is None else v.encode()) for o, s, v in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    events = log.select("topic", "partition", "offset")
    assert sorted(r.offset for r in without_retries(events, log).collect()) == [1, 2, 2, 5, 6, 7, 8]


def test_repeated_actions_are_no_retries(spark):
    # Made up: one purchase every four seconds, then a delete that is sent twice.
    start = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    event = '{"Host": "p", "event_type": "%s", "item": "sword", "item_type": "wood"}'
    times = [*((4 * i, "purchase") for i in range(10)), (60, "delete"), (61, "delete")]
    rows = [(None, (event % kind).encode(), "events", 0, i, start + dt.timedelta(seconds=s), 0) for i, (s, kind) in enumerate(times)]
    log = spark.createDataFrame(rows, ENVELOPE)
    left = apply_deletes(without_retries(message_events(log), log))
    assert sorted(r.offset for r in left.collect()) == list(range(9))
