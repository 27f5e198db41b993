"""Exam and game messages built here, with broken, repeated and odd values."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from actimetry.plans import assessments as a
from actimetry.plans import game_events as g
from actimetry.schemas import ENVELOPE
from actimetry.sources.json_arrays import split_json_arrays
from actimetry.sources.topics import topic_peek

UTC = dt.timezone.utc


def envelope(spark, values, topic="exams"):
    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, 0, i, dt.datetime(2024, 6, 1, 0, 0, i, tzinfo=UTC), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def question(result, options=None):
    return {"id": f"q-{result}", "user_result": result, "options": options}


def attempt(name, questions, counts=True):
    doc = {"exam_name": name, "user_exam_id": f"u-{name}-{len(questions or [])}"}
    seq = {"questions": questions}
    if counts:
        seq["counts"] = {"all_correct": all(q and q["user_result"] == "correct" for q in questions or []),
                         "correct": 1, "total": len(questions or [])}
    doc["sequences"] = seq
    return json.dumps(doc)


@pytest.fixture()
def exam_log(spark):
    # Made-up attempts, including a repeat, NULL parts and broken text.
    six = [question("correct", [{"id": "o1", "checked": True}, {"checked": False}]) for _ in range(6)]
    values = [
        attempt("Algebra", []),
        attempt("Algebra", [question("correct", [])]),
        attempt("Geometry", six),
        attempt("Geometry", six + [question("incorrect", None)]),
        attempt("Geometry", six + [question("incorrect", None)]),   # redelivered copy
        json.dumps({"user_exam_id": "no-name", "sequences": None}),
        json.dumps({"exam_name": "Logic", "sequences": {"questions": [None, question("unanswered")]}}, ensure_ascii=False),
        '{"exam_name": "Cut',
        "[1, 2]",
        "",
        None,
    ]
    return envelope(spark, values)


def test_attempt_counts(spark, exam_log):
    attempts = a.parse_attempts(exam_log)
    assert attempts.count() == 7
    assert a.attempt_count(attempts).first()[0] == 6
    assert a.distinct_exam_count(attempts).first()[0] == 3
    per_exam = [tuple(r) for r in a.attempts_per_exam(attempts).collect()]
    assert per_exam == [("Geometry", 3), ("Algebra", 2), ("Logic", 1), (None, 0)]
    assert [tuple(r) for r in a.most_common_exams(attempts).collect()] == [("Geometry", 3)]
    assert [tuple(r) for r in a.least_common_exams(attempts).collect()] == [(None, 0)]
    assert [tuple(r) for r in a.attempts_for_exam(attempts, "Algebra").collect()] == [("Algebra", 2)]
    assert a.attempts_for_exam(attempts, "algebra").count() == 0
    rec = a.message_reconciliation(exam_log).first().asDict()
    assert rec == {"message_count": 11, "parsed_count": 7, "unparseable_count": 4,
                   "named_attempt_count": 6, "distinct_user_exam_ids": 5}


def test_questions_and_options(spark, exam_log):
    attempts = a.parse_attempts(exam_log)
    # Options present: 1 (empty array) + 6 + 6 + 6 questions; NULL options and NULL questions do not count.
    assert a.questions_with_options(attempts).first()[0] == 19
    positions = {(r.position, r.user_result): r.question_count for r in a.question_position_results(attempts).collect()}
    assert positions[(0, "correct")] == 4 and positions[(6, "incorrect")] == 2 and positions[(1, "unanswered")] == 1
    assert (0, None) not in positions
    flat = a.answer_options_flat(attempts).collect()
    assert len(flat) == 3 * 6 * 2
    assert {r.option_id for r in flat} == {"o1", None}
    wide = {r.user_exam_id: tuple(r)[2:] for r in a.question_results_wide(attempts).collect()}
    assert wide["u-Algebra-0"] == (None,) * 6
    assert wide["u-Geometry-7"] == ("correct",) * 6
    share = a.perfect_attempt_share(attempts).first().percentage
    assert share == pytest.approx(100 * 3 / 7)


def test_topic_peek_and_schema_discovery(spark, exam_log):
    peek = topic_peek(exam_log, 3).collect()
    assert [r.offset for r in peek] == [0, 1, 2]
    assert len(topic_peek(exam_log, None).collect()) == 11
    paths = {(r.path, r.json_type): r.message_count for r in a.schema_discovery(exam_log).collect()}
    assert paths[("sequences", "null")] == 1
    assert paths[("sequences.questions[]", "null")] == 1
    assert paths[("sequences.questions[].options", "null")] == 3


def test_json_array_files(spark, scratch):
    docs = [{"b": 1, "a": "x\ny"}, {"a": [1, 2.5, {"z": None}]}, {"name": "Ünïcode"}]
    os.makedirs(os.path.join(scratch, "p0"))
    with open(os.path.join(scratch, "p0", "part.json"), "w") as f:
        f.write("[\n" + ",\n  ".join(json.dumps(d, ensure_ascii=False) for d in docs) + "\n]")
    with open(os.path.join(scratch, "empty.json"), "w") as f:
        f.write("[]")
    messages = [r.message for r in split_json_arrays(spark, scratch).collect()]
    assert all("\n" not in m for m in messages)
    assert sorted(json.dumps(json.loads(m), sort_keys=True) for m in messages) == sorted(
        json.dumps(d, sort_keys=True) for d in docs
    )


@pytest.fixture()
def game_log(spark):
    # Made-up game events: current and old shapes, odd keys, broken text.
    values = [
        json.dumps({"Host": "p1", "Accept": "*/*", "User-Agent": "ua", "event_type": "purchase", "item": "sword", "item_type": "wood"}),
        json.dumps({"Host": "p1", "event_type": "default", "item": None, "item_type": None, "Cache-Control": "max-age=0"}),
        json.dumps({"Host": "p1", "event_type": "purchase_sword", "timestamp": "1999"}),
        json.dumps({"Host": "p1", "event_type": None, "item": "shield"}),
        json.dumps({"host": "lower", "item": "sword", "event_type": "sell"}),
        json.dumps({"Host": "p2", "User-Agent": "Müller/1.0", "event_type": "delete", "item": "sword", "item_type": "wood"}),
        '{"Host": "p3", "event_type": "purch',
        "",
    ]
    return envelope(spark, values, topic="events")


def test_event_parsing(spark, game_log):
    events = g.timed_events(game_log)
    rows = events.collect()
    assert len(rows) == 6
    assert rows[2].event_type == "purchase_sword" and rows[2].item is None
    assert rows[2].timestamp == "2024-06-01 00:00:02"
    assert rows[4].Host is None
    assert rows[5].User_Agent == "Müller/1.0"
    enriched = g.enrich_events(events).collect()
    assert {r.Cache_Control for r in enriched} == {"no-cache"}
    kept = [r.event_type for r in g.host_events(events, "p1").collect()]
    assert kept == ["purchase", "default", "purchase_sword", None]
    assert g.host_event_count(events, "nobody").first()[0] == 0
    assert {tuple(r) for r in g.host_items(events, "p1").collect()} == {("sword", "wood"), (None, None), ("shield", None)}
    assert [tuple(r) for r in g.activity_frequency(events).collect()] == [
        ("p1", "purchase", "sword", "wood", 1), ("p2", "delete", "sword", "wood", 1)
    ]
    inventory = {r.key_name: r.message_count for r in g.key_inventory(game_log).collect()}
    assert inventory["Host"] == 5 and inventory["host"] == 1 and inventory["timestamp"] == 1


def test_non_default_keeps_null_types(spark, game_log, scratch):
    stored = g.land_non_default_events(game_log, os.path.join(scratch, "non_default"))
    assert sorted(str(r.event_type) for r in stored.collect()) == ["None", "delete", "purchase", "purchase_sword", "sell"]


def test_requests_to_events(spark):
    requests = spark.createDataFrame(
        [
            (1, None, "GET", "/", {"Host": "h"}),
            (2, None, "DELETE", "/", {"Host": "h"}),
            (3, None, "DELETE", "/sell_a_metal_sword", {"Host": "h", "Accept": "*/*"}),
            (4, None, "POST", "/purchase_a_wooden_sword", {"Host": "h"}),
            (5, None, "GET", "/purchase_a_wooden_sword/", {"Host": "h"}),
            (6, None, "GET", "/Purchase_a_wooden_sword", {"Host": "h"}),
            (7, None, "GET", "/purchase_a_wooden_shield", {"Host": "h", "event_type": "forged"}),
            (8, None, "GET", "/purchase_a_sword", {}),
        ],
        "request_id bigint, ts timestamp, method string, path string, headers map<string,string>",
    )
    events = {r.request_id: r.event for r in g.requests_to_events(requests).collect()}
    assert set(events) == {1, 2, 3, 7}
    assert events[1] == {"event_type": "default", "item": None, "item_type": None, "Host": "h"}
    assert events[2]["event_type"] == "delete" and events[2]["item"] is None
    assert events[3] == {"event_type": "delete", "item": "sword", "item_type": "metal", "Host": "h", "Accept": "*/*"}
    assert events[7]["event_type"] == "forged"
    simple = {r.request_id: r.event for r in g.requests_to_simple_events(requests).collect()}
    assert simple == {1: {"event_type": "default", "Host": "h"}, 2: {"event_type": "delete", "Host": "h"},
                      8: {"event_type": "purchase_sword"}}
    messages = g.event_messages(g.requests_to_events(requests)).select(F.col("value").cast("string")).collect()
    assert all(json.loads(m[0]).keys() >= {"event_type", "item", "item_type"} for m in messages)


def test_no_cache_text_keeps_other_keys(spark, game_log):
    from actimetry.functions.jsonfns import json_field

    edited = {r.offset: r.value for r in g.no_cache_messages(game_log).collect()}
    originals = {}
    for r in game_log.select("offset", F.col("value").cast("string").alias("v")).collect():
        try:
            doc = json.loads(r.v)
        except (TypeError, ValueError):
            continue
        originals[r.offset] = doc
    assert set(edited) == set(originals)
    for offset, doc in originals.items():
        want = dict(doc, **{"Cache-Control": "no-cache"})
        assert json.loads(edited[offset]) == want
    fields = game_log.select(json_field(F.col("value").cast("string"), "Cache-Control").alias("c")).collect()
    assert [r.c for r in fields].count("max-age=0") == 1


def test_inferred_schema_covers_keys(spark, exam_log):
    schema = a.inferred_schema(exam_log).first().schema
    assert schema.startswith("OBJECT<") and "exam_name" in schema and "questions: ARRAY<" in schema


def test_land_attempts_round_trip(spark, exam_log, scratch):
    stored = a.land_attempts(exam_log, os.path.join(scratch, "attempts"))
    assert stored.count() == 7
    assert stored.schema == a.parse_attempts(exam_log).schema


def test_sql_over_view(spark, exam_log):
    from actimetry.sources.views import query_view

    attempts = a.parse_attempts(exam_log)
    rows = query_view(attempts, "attempts_view", "SELECT exam_name, count(exam_name) AS n FROM attempts_view GROUP BY exam_name").collect()
    assert {r.exam_name: r.n for r in rows}["Geometry"] == 3


def test_text_after_the_object_is_not_an_attempt(spark):
    # Made-up values: an object followed by other text, two objects, and one
    # object with only white space after it.
    log = envelope(spark, ['{"exam_name": "Junk"} trailing', '{"exam_name": "Two"}{"x": 1}', '{"exam_name": "Fine"} \n'])
    assert [r.exam_name for r in a.parse_attempts(log).collect()] == ["Fine"]
    rec = a.message_reconciliation(log).first()
    assert (rec.parsed_count, rec.unparseable_count) == (1, 2)
    assert {r.key_name: r.message_count for r in g.key_inventory(log).collect()} == {"exam_name": 1}
    assert [r.value for r in g.no_cache_messages(log).collect()] == ['{"exam_name":"Fine","Cache-Control":"no-cache"}']


def test_value_of_the_wrong_type_keeps_the_attempt(spark):
    # Made-up attempt whose counts hold text where a number belongs.
    log = envelope(spark, ['{"exam_name": "Odd", "sequences": {"counts": {"correct": "three", "total": 4}}}'])
    row = a.attempt_scores(a.parse_attempts(log)).first()
    assert (row.exam_name, row.correct, row.total) == ("Odd", None, 4)


def test_read_with_inferred_schema(spark, exam_log, game_log):
    from actimetry.sources.json_inference import read_json_inferred

    attempts = read_json_inferred(exam_log)
    assert attempts.count() == 7
    assert "exam_name" in attempts.columns and "sequences" in attempts.columns
    events = read_json_inferred(game_log, keep=("offset",))
    assert {"offset", "Host", "User-Agent", "Cache-Control", "timestamp", "host"} <= set(events.columns)
    assert events.count() == 6


def test_json_array_files_strict_and_lenient(spark, scratch):
    # Made-up files: one good array and one cut off.
    with open(os.path.join(scratch, "good.json"), "w") as f:
        f.write('[{"a": 1}, {"a": 2}]')
    with open(os.path.join(scratch, "cut.json"), "w") as f:
        f.write('[{"a": 3}, {"a"')
    assert split_json_arrays(spark, scratch, strict=False).count() == 2
    with pytest.raises(Exception):
        split_json_arrays(spark, scratch).collect()


def test_curated_attempts_and_messages_set_aside(spark, scratch):
    # Made-up attempts: a copy, odd values, ids that are no text, and a broken message.
    full = {"user_exam_id": "u1", "keen_created_at": "1704549886.1234567", "started_at": "2024-01-06T14:04:46.117Z", "max_attempts": "2.0", "certification": "false"}
    odd = {"user_exam_id": "u2", "keen_created_at": "soon", "started_at": "2024-13-41T00:00:00Z", "max_attempts": "1.5", "certification": "no"}
    values = [json.dumps(full), json.dumps(full | {"exam_name": "later copy"}), json.dumps(odd), '{"user_exam_id": 5}', '{"user_exam_id": ""}', "{", None]
    log = envelope(spark, values)
    found = {r.user_exam_id: r for r in a.curate_attempts(log, f"{scratch}/curated", f"{scratch}/aside").collect()}
    assert sorted(found) == ["u1", "u2"]
    first = spark.read.parquet(f"{scratch}/curated").where("user_exam_id = 'u1'")
    assert first.select(F.unix_micros("created_at"), F.unix_micros("started_at")).first()[:] == (1704549886123456, 1704549886117000)
    assert (found["u1"].exam_name, found["u1"].max_attempts, found["u1"].certification, found["u1"].delivery_count) == (None, 2, False, 2)
    assert found["u2"][3:5] == (None, None) and found["u2"][6:] == (None, None, 1)
    aside = {r.offset: r.value for r in spark.read.parquet(f"{scratch}/aside").collect()}
    assert aside == {3: values[3].encode(), 4: values[4].encode(), 5: b"{", 6: None}


def test_rest_scores_leave_the_question_itself_out(spark):
    log = envelope(spark, [attempt("Logic", [question("correct"), question("incorrect"), None]), attempt("Logic", [question("correct")])])
    found = {r.question_id: tuple(r)[2:] for r in a.question_quality(a.parse_attempts(log)).collect()}
    assert found == {"q-correct": (2, 1.0, 0.0, None), "q-incorrect": (1, 0.0, None, 1.0)}


def test_every_payload_key_becomes_a_column(spark, scratch):
    # Made-up events with keys that differ in case, repeat, or hold other values than text.
    values = [
        '{"Host": "a", "host": "b", "x y.z`": "\\u00e9", "timestamp": "mine"}',
        '{"Host": "c", "Host": "d", "n": 1.0, "o": {"k": [1, null]}, "gone": null}',
        "{}",
        "{",
    ]
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    found = {r.offset: r for r in g.land_all_keys(envelope(exact, values), f"{scratch}/all").collect()}
    assert {k: v.event for k, v in found.items()} == {
        0: {"Host": "a", "host": "b", "x y.z`": "é"},
        1: {"Host": "d", "n": "1.0", "o": '{"k":[1,null]}'},
        2: {},
    }
    assert found[1].timestamp == "2024-06-01 00:00:01"


def test_sessions_end_after_a_long_pause(spark):
    at = lambda minute: dt.datetime(2024, 6, 1, 23, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)
    rows = [("a", m, kind) for m, kind in ((100, None), (0, "default"), (30, "sell"), (59, "buy"), (89, "buy"), (131, "buy"))] + [(None, 5, "buy")]
    events = spark.createDataFrame([(h, at(m), k) for h, m, k in rows], "Host string, event_time timestamp, event_type string")
    found = g.player_sessions(events).orderBy("session_start").select("event_count", "action_count").collect()
    assert [tuple(r) for r in found] == [(5, 3), (1, 1)]
