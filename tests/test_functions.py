"""UTC clock helpers and JSON helpers on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from actimetry.functions import timeparts as tp
from actimetry.functions.jsonfns import merge_maps, to_json_with_nulls
from actimetry.functions.jsonpaths import document_paths

UTC = dt.timezone.utc


def _instants():
    rng = random.Random(11)
    fixed = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
        dt.datetime(1970, 1, 1, 0, 0, tzinfo=UTC),
        dt.datetime(2024, 2, 29, 11, 59, 59, 500000, tzinfo=UTC),
        dt.datetime(2024, 6, 1, 0, 0, 0, 120000, tzinfo=UTC),
        dt.datetime(2024, 6, 2, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    randoms = [
        dt.datetime(1950, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=rng.randrange(10**17 // 4))
        for _ in range(300)
    ]
    return fixed + randoms


def test_clock_parts_match_python(spark):
    instants = _instants()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, ts timestamp")
    rows = df.select(
        "i",
        tp.utc_hour("ts").alias("h"),
        tp.utc_minute("ts").alias("m"),
        tp.fractional_hour("ts").alias("fh"),
        tp.seconds_of_day("ts").alias("sod"),
        tp.utc_day_of_week("ts").alias("dow"),
        tp.utc_text("ts").alias("text"),
    ).collect()
    for r in rows:
        t = instants[r.i]
        assert r.h == t.hour and r.m == t.minute
        assert r.fh == t.hour + t.minute / 60
        assert abs(r.sod - (t.hour * 3600 + t.minute * 60 + t.second + t.microsecond / 1e6)) < 1e-6
        assert r.dow == (t.isoweekday() % 7) + 1
        text = t.strftime("%Y-%m-%d %H:%M:%S")
        if t.microsecond:
            text += "." + f"{t.microsecond:06d}".rstrip("0")
        assert r.text == text


def test_clock_parts_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 23, 30, tzinfo=UTC),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(tp.utc_hour("ts").alias("h"), tp.utc_day_of_week("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.h, r.d) == (23, 7)


def test_null_timestamp_gives_null(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp")
    r = df.select(tp.is_weekday("ts").alias("w"), tp.utc_text("ts").alias("t")).first()
    assert r.w is None and r.t is None


def test_merge_maps_right_wins_and_keeps_nulls(spark):
    df = spark.sql(
        "select map('event_type', 'purchase', 'item', cast(null as string)) l, "
        "map('event_type', 'forged', 'Host', 'h') r"
    )
    got = df.select(merge_maps(F.col("l"), F.col("r")).alias("m")).first().m
    assert got == {"item": None, "event_type": "forged", "Host": "h"}
    text = df.select(to_json_with_nulls(merge_maps(F.col("l"), F.col("r"))).alias("j")).first().j
    assert '"item":null' in text


def test_document_paths():
    text = '{"a": {"b": [1, {"c": null}], "d": "x"}, "e": [], "f": true}'
    assert document_paths(text) == {
        ("a", "object"),
        ("a.b", "array"),
        ("a.b[]", "number"),
        ("a.b[]", "object"),
        ("a.b[].c", "null"),
        ("a.d", "string"),
        ("e", "array"),
        ("f", "boolean"),
    }
    # Made-up broken and non-object inputs.
    assert document_paths('{"a": 1') == set()
    assert document_paths("[1, 2]") == set()
    assert document_paths(None) == set()


def test_prune_schema():
    from actimetry.schemas import ATTEMPT, prune_schema

    pruned = prune_schema(ATTEMPT, ["exam_name", "sequences.questions.user_result"])
    assert pruned.simpleString() == "struct<exam_name:string,sequences:struct<questions:array<struct<user_result:string>>>>"
    whole = prune_schema(ATTEMPT, ["sequences", "sequences.counts"])
    assert whole["sequences"].dataType == ATTEMPT["sequences"].dataType
    assert prune_schema(ATTEMPT, ["no_such_key"]).fields == []
