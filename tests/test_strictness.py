"""Messages, routes and stored outputs at their edges. All inputs are made up for these tests."""

import datetime as dt
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from actimetry.plans import assessments as a
from actimetry.plans import bikeshare as b
from actimetry.plans import game_events as g
from actimetry.schemas import ENVELOPE
from actimetry.sources.json_arrays import split_json_array_lines, split_json_arrays
from actimetry.sources.json_inference import read_json_inferred, struct_ddl
from actimetry.streaming.game_ingest import read_ingested

# Deliberately broken: none of these is exactly one JSON object.
NOT_ONE_OBJECT = [
    '{"exam_name":"X"}]', '{"exam_name":"X"}] junk', "{'exam_name':'X'}", '{"exam_name":NaN}', '{"exam_name":"X"},{"a":1}',
    '{"exam_name":"X"} {"a":1}', "[]", "5", "null", "", "{", '{"exam_name":"X"}}',
]


def envelope(spark, values):
    time = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode(), "t", 0, i, time, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_only_one_object_counts(spark):
    log = envelope(spark, [*NOT_ONE_OBJECT, None, ' {"exam_name":"X"} ', "{}", '{"exam_name":5}'])
    assert a.parse_attempts(log).count() == 3
    counts = a.message_reconciliation(log).first()
    assert (counts.message_count, counts.parsed_count, counts.named_attempt_count) == (len(NOT_ONE_OBJECT) + 4, 3, 1)
    assert {tuple(r) for r in a.schema_discovery(log).collect()} == {("exam_name", "string", 1), ("exam_name", "number", 1)}
    assert g.decode_events(log).count() == 3
    assert {tuple(r) for r in g.key_inventory(log).collect()} == {("exam_name", 2)}


def test_odd_element_leaves_its_neighbours(spark):
    questions = [{"id": "q1", "options": [{"id": "o1"}, "odd", {"id": "o2"}]}, 5, {"id": "q2"}]
    log = envelope(spark, [json.dumps({"exam_name": "X", "sequences": {"questions": questions}})])
    found = a.parse_attempts(log).select("sequences.questions").first()[0]
    assert [q and q.id for q in found] == ["q1", None, "q2"]
    assert [o and o.id for o in found[0].options] == ["o1", None, "o2"]


def test_discovery_survives_bad_bytes_and_deep_nesting(spark):
    deep = '{"a":' + "[" * 900 + "]" * 900 + "}"
    log = envelope(spark, [b'{"a":"\xff"}', r'{"\ud800":1}', deep, '{"b":1}'])
    assert ("b", "number", 1) in {tuple(r) for r in a.schema_discovery(log).collect()}


def test_repeated_key_and_new_value(spark):
    log = envelope(spark, ['{"a":1,"a":2}', '{"a":1,"Cache-Control":"x"}'])
    texts = [json.loads(r.value) for r in g.no_cache_messages(log).orderBy("offset").collect()]
    assert texts == [{"a": 2, "Cache-Control": "no-cache"}, {"a": 1, "Cache-Control": "no-cache"}]


def test_inferred_schema_keeps_key_names(spark):
    assert struct_ddl("OBJECT<AVOID: BIGINT, VOID: VOID, b: ARRAY<OBJECT<c: VOID>>>") == (
        "STRUCT<AVOID: BIGINT, VOID: STRING, b: ARRAY<STRUCT<c: STRING>>>"
    )
    assert read_json_inferred(envelope(spark, ['{"AVOID":1}'])).first().AVOID == 1


@pytest.mark.parametrize("k", [1, 2, 5, 50])
def test_two_leg_routes_against_all_pairs(spark, k):
    trips = {("A", "B"): 1, ("B", None): 3, (None, "B"): 2, ("B", "A"): 2, ("B", "B"): 1, (None, None): 4, ("A", None): 1}
    rows = [route for route, n in trips.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "start_station_name string, end_station_name string")
    low = lambda name: (name is not None, name or "")
    pairs = [
        (s, via, e, (n + m) / 2) for ((s, via), n), ((v, e), m) in itertools.product(trips.items(), repeat=2) if via is not None and via == v
    ]
    pairs.sort(key=lambda r: (-r[3], low(r[0]), low(r[1]), low(r[2])))
    assert [tuple(r) for r in b.two_leg_routes(table, k).collect()] == pairs[:k]


def test_route_order_is_busiest_first_then_names(spark):
    rows = [("B", "A"), ("B", "A"), ("A", "C"), (None, "C"), ("A", "B")]
    rows = [(i, *route) for i, route in enumerate(rows)]
    table = spark.createDataFrame(rows, "trip_id long, start_station_name string, end_station_name string")
    assert [(r.start_station_name, r.end_station_name) for r in b.popular_routes(table).collect()] == [("B", "A"), (None, "C"), ("A", "B"), ("A", "C")]


def test_split_leaves_no_stale_rows_in_a_dynamic_session(spark, scratch):
    event = lambda kind: json.dumps({"Host": "h", "event_type": kind})
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for kind in ("sell", "ditch"):
            events = g.enrich_events(g.timed_events(envelope(spark, [event(kind)])))
            stored = g.split_events_by_type(events, os.path.join(scratch, "types"))
        assert [r.event_type for r in stored.collect()] == ["ditch"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_landed_events_without_any_event(spark, scratch):
    os.makedirs(os.path.join(scratch, "none"))
    assert read_ingested(spark, os.path.join(scratch, "none")).count() == 0


def test_late_arrivals_by_band(spark):
    sent = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc).timestamp()
    ages = [0, -5, 3599.5, 3600, 86_400, 7 * 86_400, None]
    values = [json.dumps({"exam_name": "X", "keen_created_at": None if x is None else f"{sent - x}"}) for x in ages]
    found = {r.delay_band: (r.attempt_count, r.exam_share) for r in a.late_arrivals(envelope(spark, [*values, '{"keen_created_at":"1e9"}'])).where(F.col("exam_name") == "X").collect()}
    assert found == {
        "under 1 hour": (3, 3 / 7), "1 hour to 1 day": (1, 1 / 7), "1 to 7 days": (1, 1 / 7), "7 days or more": (1, 1 / 7), "unknown": (1, 1 / 7)
    }


def test_array_with_one_object_per_line_is_read_by_several_tasks(spark, scratch):
    objects = [json.dumps({"b": i, "a": ["]", "x" * 50]}) for i in range(2000)]
    with open(os.path.join(scratch, "array.json"), "w") as file:
        file.write("[" + "\n,".join(objects) + "]\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = split_json_array_lines(spark, scratch)
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, split_json_arrays(spark, scratch).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_that_is_no_object_fails_or_is_skipped(spark, scratch):
    with open(os.path.join(scratch, "array.json"), "w") as file:
        file.write('[\n{"a":1},\n{"a":\n]\n')
    assert split_json_array_lines(spark, scratch, strict=False).count() == 1
    with pytest.raises(Exception, match="not one object"):
        split_json_array_lines(spark, scratch).collect()
