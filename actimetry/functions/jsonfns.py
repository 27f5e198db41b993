"""JSON and map expressions used by the message pipelines."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def decoded_value(column: str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return F.col(column).cast("string")


#: Key of the element that closes the array around a message; no message holds it.
END_OF_MESSAGE = "end_of_message_6f0c1d52b7e84a39"
#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _loose(kind: T.DataType) -> T.DataType:
    """``kind`` with the elements of arrays of objects as JSON text."""
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return T.ArrayType(T.StringType())
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in kind.fields])
    return kind


def _typed(value: Column, kind: T.DataType) -> Column:
    """``value``, read as :func:`_loose` type, as ``kind``: an element that isn't an object is NULL, its neighbours stay."""
    if _loose(kind) == kind:
        return value
    if isinstance(kind, T.StructType):
        # Other fields stay in place, so keys that differ only in case stay apart.
        whole = value
        for f in kind.fields:
            if _loose(f.dataType) != f.dataType:
                whole = whole.withField(f"`{f.name}`", _typed(value.getField(f.name), f.dataType))
        return whole
    element = kind.elementType
    read = F.transform(value, lambda text: F.from_json(text, _loose(element), STRICT))
    return read if _loose(element) == element else F.transform(read, lambda item: _typed(item, element))


def _wrapped(text: Column, schema: T.StructType) -> Column:
    """The elements of ``[text, {END_OF_MESSAGE: true}]``."""
    element = T.StructType([*schema.fields, T.StructField(END_OF_MESSAGE, T.BooleanType())])
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{END_OF_MESSAGE}":true}}]'))
    return F.from_json(closed, T.ArrayType(element), STRICT)


def _holds_one(parsed: Column) -> Column:
    closed = F.get(parsed, F.lit(1)).getField(END_OF_MESSAGE)
    return (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.coalesce(closed, F.lit(False))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The text parsed as ``schema`` when it is exactly one JSON object, else NULL.

    The text is parsed as the first element of a JSON array whose second
    element is known. Broken text, a bare value, an empty text and anything
    after the object (a bracket that would close the array, a second object)
    all leave something other than these two. One parse per message does both
    the check and the extraction. Keys match case-sensitively; missing keys
    and JSON nulls give NULL, and so does a value of the wrong type.
    """

    loose = _loose(schema)

    def checked(parsed: Column) -> Column:
        first = F.get(parsed, F.lit(0))
        read = _typed(first.dropFields(END_OF_MESSAGE), schema) if schema.fields else F.struct(F.lit(True).alias("parsed"))
        return F.when(_holds_one(parsed), read)

    # As the argument of a lambda, the parsed array is computed once.
    return F.get(F.transform(F.array(_wrapped(text, loose)), checked), F.lit(0))


def is_parsed_object(doc: Column) -> Column:
    """True when :func:`parse_object` read exactly one JSON object."""
    return doc.isNotNull()


def is_one_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, by the check of :func:`parse_object`; values are skipped."""
    return F.coalesce(_holds_one(_wrapped(text, T.StructType([]))), F.lit(False))


def parse_once(log: DataFrame, doc: Column, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``doc`` (a parsed struct) computed once per row.

    Catalyst treats ``from_json`` as cheap and copies it into every filter
    and projection that reads the struct, which parses each message several
    times. Producing the struct from a one-element ``explode`` makes it the
    output of a generator, which is evaluated once and never inlined.
    """
    return log.select(*keep, F.explode(F.array(doc)).alias("doc"))


def parse_json_objects(log: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Messages whose value is exactly one JSON object, as the fields of ``schema``.

    ``keep`` names envelope columns to carry along. Each message is parsed
    once, by one ``from_json`` in the JVM.
    """
    # Star expansion takes the fields by position, so keys that differ only
    # in case (``Host`` and ``host``) stay apart.
    return (
        parse_once(log, parse_object(decoded_value(), schema), keep)
        .where(is_parsed_object(F.col("doc")))
        .select(*keep, "doc.*")
    )


def json_field(text: Column, key: str) -> Column:
    """Text of top-level key ``key`` of a JSON document (NULL when absent or not JSON)."""
    return F.get_json_object(text, "$['" + key.replace("'", "\\'") + "']")


def set_json_field(text: Column, key: str, value: str) -> Column:
    """JSON text with top-level ``key`` set to the string ``value``; every other key is kept.

    The document is read as ``map<string, variant>``, so numbers, objects and
    arrays of the other keys keep their JSON types. A map can't hold a key
    twice; a text that does gets the new value at its end, where it wins as the
    last value of its key. Text that is not one JSON object gives NULL.
    """
    doc = F.from_json(text, "map<string,variant>", STRICT)
    kept = F.map_filter(doc, lambda k, _v: k != F.lit(key))
    edited = F.to_json(F.map_concat(kept, F.create_map(F.lit(key), F.parse_json(F.lit(json.dumps(value))))))
    body = F.regexp_replace(text, r"\}\s*$", "")
    appended = F.concat(body, F.lit(f",{json.dumps(key)}:{json.dumps(value)}}}"))
    keys = F.json_object_keys(text)
    return F.when(
        is_one_object(text), F.when(F.size(keys) == F.size(F.array_distinct(keys)), edited).otherwise(appended)
    )


def top_level_keys(text: Column) -> Column:
    """Distinct top-level keys of a JSON object; NULL when the text is not one object."""
    return F.when(is_one_object(text), F.array_distinct(F.json_object_keys(text)))


def merge_maps(left: Column, right: Column) -> Column:
    """Union of two maps where the right map wins on a shared key.

    ``map_concat`` alone fails on duplicate keys, so keys of ``right`` are
    first removed from ``left``.
    """
    right_keys = F.map_keys(right)
    return F.map_concat(F.map_filter(left, lambda k, _v: ~F.array_contains(right_keys, k)), right)


def to_json_with_nulls(column: Column) -> Column:
    """JSON text of a struct or map, writing NULL values as explicit ``null``."""
    return F.to_json(column, {"ignoreNullFields": "false"})
