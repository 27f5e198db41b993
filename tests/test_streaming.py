"""Incremental landing: restarts and replayed micro-batches add nothing twice."""

import json
import os

from pyspark.sql import functions as F

from actimetry.streaming.game_ingest import _batch_writer, ingested_events, read_ingested, read_topic_stream, start_event_ingest
from actimetry.plans.game_events import TYPE_DATASETS
from tests.test_message_cases import envelope


def _messages(spark, start, count):
    # Made-up game events, offsets start .. start + count - 1.
    values = [
        json.dumps({"Host": f"p{i % 3}", "event_type": ["purchase", "default", "delete"][i % 3], "item": "sword", "item_type": "wood"})
        for i in range(count)
    ]
    rows = envelope(spark, values, topic="events")
    return rows.withColumn("offset", F.col("offset") + start)


def test_restart_resumes_without_repeats(spark, scratch):
    topic = os.path.join(scratch, "topic")
    all_events, types_root, checkpoint = (os.path.join(scratch, n) for n in ("all", "types", "ckpt"))
    _messages(spark, 0, 30).write.parquet(topic)
    start_event_ingest(read_topic_stream(spark, "events", parquet_folder=topic), all_events, types_root, checkpoint).awaitTermination()
    # A second run with nothing new adds nothing.
    start_event_ingest(read_topic_stream(spark, "events", parquet_folder=topic), all_events, types_root, checkpoint).awaitTermination()
    assert read_ingested(spark, all_events).count() == 30
    _messages(spark, 30, 12).write.mode("append").parquet(topic)
    start_event_ingest(read_topic_stream(spark, "events", parquet_folder=topic), all_events, types_root, checkpoint).awaitTermination()
    landed = read_ingested(spark, all_events)
    assert landed.count() == 42
    assert landed.select("offset").distinct().count() == 42
    typed = spark.read.parquet(types_root)
    assert sorted(r.dataset for r in typed.select("dataset").distinct().collect()) == ["default_hits", "purchases"]
    assert typed.count() == 28


def test_replayed_batch_replaces_its_own_files(spark, scratch):
    all_events, types_root = os.path.join(scratch, "all"), os.path.join(scratch, "types")
    write = _batch_writer(all_events, types_root, TYPE_DATASETS)
    batch = ingested_events(_messages(spark, 0, 9))
    write(batch, 0)
    write(batch, 0)
    write(ingested_events(_messages(spark, 9, 3)), 1)
    assert read_ingested(spark, all_events).count() == 12
    assert spark.read.parquet(types_root).count() == 8


def test_attempts_land_incrementally(spark, scratch):
    from actimetry.streaming.attempt_ingest import read_landed_attempts, start_attempt_ingest

    # Made-up attempts, one broken.
    values = [json.dumps({"exam_name": f"exam {i % 4}", "user_exam_id": str(i)}) for i in range(20)] + ['{"exam_name": "cut']
    topic, landed, checkpoint = (os.path.join(scratch, n) for n in ("topic", "attempts", "ckpt"))
    first = envelope(spark, values[:10], topic="exams")
    second = envelope(spark, values[10:], topic="exams").withColumn("offset", F.col("offset") + 10)
    for arriving in (first, second):
        arriving.write.mode("append").parquet(topic)
        start_attempt_ingest(read_topic_stream(spark, "exams", parquet_folder=topic), landed, checkpoint).awaitTermination()
    start_attempt_ingest(read_topic_stream(spark, "exams", parquet_folder=topic), landed, checkpoint).awaitTermination()
    rows = read_landed_attempts(spark, landed)
    assert rows.count() == 20
    assert rows.select("offset").distinct().count() == 20
    assert {r.exam_name for r in rows.collect()} == {"exam 0", "exam 1", "exam 2", "exam 3"}


def test_stream_source_needs_exactly_one_origin(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        read_topic_stream(spark, "events")
    with pytest.raises(ValueError):
        read_topic_stream(spark, "events", bootstrap_servers="broker:9092", parquet_folder=scratch)
