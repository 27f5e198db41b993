"""Tables that streams keep up to date: equal to a full rebuild, whole for readers, and safe to resume. Messages are made up."""

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from actimetry.plans import assessments, game_events
from actimetry.schemas import ENVELOPE
from actimetry.streaming import compaction
from actimetry.streaming.curated_attempts import read_curated_attempts, read_set_aside, start_curated_attempts
from actimetry.streaming.game_ingest import read_topic_stream, start_event_ingest
from actimetry.streaming.live_sessions import SESSIONS, read_live_sessions, start_live_sessions
from actimetry.streaming.versions import VersionedTable

START = datetime(2024, 6, 1, tzinfo=timezone.utc)


def messages(spark, values, topic, seed):
    """Envelopes with times in random order over two days."""
    draw = random.Random(seed)
    times = [START + timedelta(minutes=draw.randrange(2 * 24 * 60)) for _ in values]
    rows = [(None, v.encode(), topic, 0, i, at, 0) for i, (v, at) in enumerate(zip(values, times, strict=True))]
    return spark.createDataFrame(rows, ENVELOPE)


def game_messages(spark, count=240):
    draw = random.Random(count)
    kinds = ["purchase", "default", None, "sell"]
    values = [json.dumps({"Host": f"p{draw.randrange(5)}", "event_type": draw.choice(kinds), "item": "sword"}) for _ in range(count)]
    return messages(spark, [*values, "cut {", '{"event_type": "default"}'], "events", count)


def arrive(rows, topic, parts, start):
    """The rows in ``parts`` steps, in random order, with a new run of the stream for each."""
    rows = rows.withColumn("step", F.pmod(F.xxhash64("offset"), F.lit(parts))).cache()
    for step in range(parts):
        rows.where(F.col("step") == step).drop("step").coalesce(1).write.mode("append").parquet(topic)
        start(read_topic_stream(rows.sparkSession, "t", parquet_folder=topic)).awaitTermination()


def same(left, right):
    assert left.columns == right.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, right.collect()))


def test_live_sessions_equal_sessions_of_all_messages(spark, scratch):
    rows, path, checkpoint = game_messages(spark), os.path.join(scratch, "sessions"), os.path.join(scratch, "ckpt")
    arrive(rows, os.path.join(scratch, "topic"), 4, lambda log: start_live_sessions(log, path, checkpoint, buckets=3))
    same(read_live_sessions(spark, path), game_events.player_sessions(game_events.message_events(rows)))


def test_late_event_joins_two_sessions(spark):
    def at(minutes, count):
        return ("p", START + timedelta(minutes=minutes[0]), START + timedelta(minutes=minutes[1]), count, 0)

    # The long span reaches past the short one that starts inside it.
    spans = spark.createDataFrame([at((0, 300), 9), at((100, 100), 1), at((320, 320), 1), at((351, 351), 1)], SESSIONS)
    assert sorted(r.event_count for r in game_events.merge_spans(spans, 30).collect()) == [1, 11]
    late = spans.union(spark.createDataFrame([at((335, 335), 1)], SESSIONS))
    assert [r.event_count for r in game_events.merge_spans(late, 30).collect()] == [13]


def attempt_messages(spark):
    draw = random.Random(3)
    values = [
        json.dumps({"user_exam_id": f"u{draw.randrange(60)}", "exam_name": f"exam {draw.randrange(9)}", "max_attempts": "1.0"})
        for _ in range(150)
    ]
    return messages(spark, [*values, "cut {", '{"user_exam_id": 5}', '{"user_exam_id": ""}'], "exams", 1)


def test_curated_attempts_equal_a_rebuild(spark, scratch):
    rows, path, checkpoint = attempt_messages(spark), os.path.join(scratch, "live"), os.path.join(scratch, "ckpt")
    arrive(rows, os.path.join(scratch, "topic"), 3, lambda log: start_curated_attempts(log, path, checkpoint, buckets=4))
    whole = assessments.curate_attempts(rows, os.path.join(scratch, "whole"), os.path.join(scratch, "aside"))
    found = read_curated_attempts(spark, path)
    same(found, whole)
    aside = read_set_aside(spark, path)
    same(aside, spark.read.parquet(os.path.join(scratch, "aside")))
    assert found.agg(F.sum("delivery_count")).first()[0] + aside.count() == rows.count()


def test_only_buckets_with_new_messages_change(spark, scratch):
    path, checkpoint, topic = (os.path.join(scratch, n) for n in ("live", "ckpt", "topic"))
    rows = attempt_messages(spark)
    arrive(rows, topic, 1, lambda log: start_curated_attempts(log, path, checkpoint, buckets=8))
    before = VersionedTable(spark, os.path.join(path, "attempts"), "user_exam_id string").folders()
    one = rows.where(F.col("value").cast("string").contains('"u7"')).limit(1).withColumn("offset", F.lit(999).cast("long"))
    arrive(one, topic, 1, lambda log: start_curated_attempts(log, path, checkpoint, buckets=8))
    after = VersionedTable(spark, os.path.join(path, "attempts"), "user_exam_id string").folders()
    assert before.keys() == after.keys()
    assert sum(before[part] != after[part] for part in before) == 1


def test_replayed_and_unfinished_versions(spark, scratch):
    table = VersionedTable(spark, scratch, "a int")
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "a int, part string")
    table.replace(0, rows, ["x", "y"])
    reader = table.read()
    # Files that no version names yet are not read.
    rows.write.partitionBy("part").parquet(os.path.join(scratch, "data", "version=1"))
    assert sorted(r.a for r in table.read().collect()) == [1, 2]
    table.replace(1, spark.createDataFrame([(3, "x")], "a int, part string"), ["x"], gone=["y"])
    assert [r.a for r in table.read().collect()] == [3]
    assert sorted(r.a for r in reader.collect()) == [1, 2]


@pytest.fixture()
def landing(spark, scratch):
    paths = {n: os.path.join(scratch, n) for n in ("all", "types", "ckpt", "compacted", "topic")}
    rows = game_messages(spark)
    start = lambda log: start_event_ingest(log, paths["all"], paths["types"], paths["ckpt"])
    arrive(rows, paths["topic"], 4, start)
    return paths, start


def test_compaction_keeps_every_event(spark, landing):
    paths, start = landing
    where = [paths[n] for n in ("all", "types")]
    read = lambda: compaction.read_landing(spark, *where, paths["compacted"])
    before = read()
    rows = before.collect()
    compact = lambda target: compaction.compact_landing(spark, *where, paths["ckpt"], paths["compacted"], target)
    compact(2_000)
    same(read(), before)
    for name, dataset in compaction.landed_datasets(spark, *where, paths["compacted"]).items():
        stored = dataset.table.read()
        assert stored.count() == sum(r.dataset == name for r in rows)
        files = stored.inputFiles()
        assert not files or len(files) <= 1 + 2 * compaction._stored_bytes(stored) / 2_000
    compact(2_000)
    same(read(), before)
    # Landing goes on, and only what is new is added.
    new = game_messages(spark, 30).withColumn("offset", F.col("offset") + 1_000)
    arrive(new, paths["topic"], 2, start)
    count = read().where(F.col("dataset") == "all_events").count()
    assert count == sum(r.dataset == "all_events" for r in rows) + 31
    after = read().collect()
    compact(1 << 20)
    assert sorted(map(str, read().collect())) == sorted(map(str, after))


def test_duplicate_deliveries(spark):
    rows = attempt_messages(spark)
    times = {}
    for r in rows.collect():
        found = json.loads(r.value) if r.value.endswith(b"}") else {}
        if isinstance(found.get("user_exam_id"), str) and found["user_exam_id"]:
            times.setdefault(found["user_exam_id"], []).append(r.timestamp)
    expected = {}
    for name, at in times.items():
        at.sort()
        if len(at) > 1:
            expected[name] = (len(at), at[0], at[-1], max((b - a).total_seconds() for a, b in zip(at, at[1:])))
    assert {r[0]: tuple(r)[1:] for r in assessments.duplicate_deliveries(rows).collect()} == expected
