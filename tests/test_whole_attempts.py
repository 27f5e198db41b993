"""Attempts stored with the type found in the messages. The messages are made up for the test."""

import json

import pytest

from actimetry.plans.assessments import land_whole_attempts
from actimetry.schemas import ENVELOPE

MESSAGES = [
    '{"exam_name": "Git", "n": 1, "tags": [], "extra": {}, "who": {"id": 7, "Id": "x"}}',
    '{"exam_name": "Git", "n": 1.25, "tags": ["a", null, "b"], "who": {"id": 9007199254740993}}',
    '{"exam_name": 5, "a key, with (signs)": true, "deep": [{"x": [{"y": null}]}, {"x": [{"z": "\\u00e9\\n"}]}]}',
    '{"exam_name": {"en": "Git"}, "n": null, "deep": [], "`quoted`": "OBJECT<VOID>"}',
    "{}",
]
UNUSABLE = ["", "[1]", "7", '{"n": 1} {"n": 2}', "{'n': 1}", None]


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def land(spark, texts, path):
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    exact.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(None, None if t is None else t.encode(), "exams", 0, i, None, 0) for i, t in enumerate(texts)]
    return {r.offset: r.attempt for r in land_whole_attempts(exact.createDataFrame(rows, ENVELOPE), path).collect()}


def test_attempts_come_back_whole(spark, scratch):
    found = land(spark, MESSAGES + UNUSABLE, f"{scratch}/whole")
    assert {i: without_nulls(json.loads(t)) for i, t in found.items()} == {
        i: without_nulls(json.loads(t)) for i, t in enumerate(MESSAGES)
    }


def test_last_value_of_a_repeated_key_counts(spark, scratch):
    assert json.loads(land(spark, ['{"n": 1, "n": 2}'], f"{scratch}/whole")[0]) == {"n": 2}


@pytest.mark.parametrize("texts", [[], UNUSABLE, ["{}"]])
def test_topics_without_keys(spark, scratch, texts):
    assert list(land(spark, texts, f"{scratch}/whole").values()) == ["{}"] * texts.count("{}")
