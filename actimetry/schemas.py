"""Declared schemas of the inputs and of the parsed documents.

Messages are parsed with these schemas rather than inferred: inference costs
an extra pass over the data and loses nested values whose types vary.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of a message read from a topic (the Kafka source's columns).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

OPTION = T.StructType(
    [
        T.StructField("at", T.StringType()),
        T.StructField("checked", T.BooleanType()),
        T.StructField("correct", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("submitted", T.LongType()),
    ]
)

QUESTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("options", T.ArrayType(OPTION)),
        T.StructField("user_correct", T.BooleanType()),
        T.StructField("user_incomplete", T.BooleanType()),
        T.StructField("user_result", T.StringType()),
        T.StructField("user_submitted", T.BooleanType()),
    ]
)

COUNTS = T.StructType(
    [
        T.StructField("all_correct", T.BooleanType()),
        T.StructField("correct", T.LongType()),
        T.StructField("incomplete", T.LongType()),
        T.StructField("incorrect", T.LongType()),
        T.StructField("submitted", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("unanswered", T.LongType()),
    ]
)

SEQUENCES = T.StructType(
    [
        T.StructField("attempt", T.LongType()),
        T.StructField("counts", COUNTS),
        T.StructField("id", T.StringType()),
        T.StructField("questions", T.ArrayType(QUESTION)),
    ]
)

# One exam attempt. Typed values that arrive as text ("false", "1.0", epoch
# seconds, ISO times) stay strings.
ATTEMPT = T.StructType(
    [
        T.StructField("base_exam_id", T.StringType()),
        T.StructField("certification", T.StringType()),
        T.StructField("exam_name", T.StringType()),
        T.StructField("keen_created_at", T.StringType()),
        T.StructField("keen_id", T.StringType()),
        T.StructField("keen_timestamp", T.StringType()),
        T.StructField("max_attempts", T.StringType()),
        T.StructField("sequences", SEQUENCES),
        T.StructField("started_at", T.StringType()),
        T.StructField("user_exam_id", T.StringType()),
    ]
)

# Payload keys of a game event, as they appear in the JSON text.
GAME_EVENT_KEYS = ("Accept", "Host", "User-Agent", "event_type", "item", "item_type")

GAME_EVENT = T.StructType([T.StructField(k, T.StringType()) for k in GAME_EVENT_KEYS])

# Request log of the game API.
GAME_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    ]
)


def prune_schema(schema: T.StructType, paths: list[str] | tuple[str, ...]) -> T.StructType:
    """``schema`` cut down to the dotted ``paths`` it names (arrays are walked through).

    ``prune_schema(ATTEMPT, ["exam_name", "sequences.counts"])`` keeps
    ``exam_name`` and ``sequences`` holding only ``counts``. Parsing JSON with
    the smaller schema skips the other values instead of building them.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        # An empty rest means the whole field.
        wanted.setdefault(head, []).append(rest)
    fields = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        rest = wanted[field.name]
        if "" in rest:
            fields.append(field)
        else:
            fields.append(T.StructField(field.name, _prune_type(field.dataType, rest), field.nullable))
    return T.StructType(fields)


def _prune_type(data_type: T.DataType, paths: list[str]) -> T.DataType:
    if isinstance(data_type, T.StructType):
        return prune_schema(data_type, paths)
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_prune_type(data_type.elementType, paths), data_type.containsNull)
    return data_type
