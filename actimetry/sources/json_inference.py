"""Reading JSON messages with a schema inferred from the messages themselves.

Declared schemas are the default (no extra pass, stable types). Inference is
for topics whose shape is not known yet: one aggregate
(``schema_of_variant_agg`` over ``parse_json``) merges the types of every
message that is one JSON object, then ``from_json`` parses with the result.
That is two passes over the topic, as with Spark's own JSON inference.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actimetry.functions.jsonfns import decoded_value, is_one_object, parse_json_objects


#: A quoted key (left as it is), or a type name; a key that reads like one is followed by a colon.
TYPE_NAME = re.compile(r"`(?:[^`]|``)*`|(?<![^ <])(OBJECT|VOID)(?=[<,>]|$)")


def _objects(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and ``doc``, a variant, of every message that is one JSON object."""
    doc = F.try_parse_json(decoded_value())
    return (
        log.select(*keep, doc.alias("doc"), is_one_object(decoded_value()).alias("one_object"))
        .where(F.col("one_object") & F.schema_of_variant(F.col("doc")).startswith("OBJECT"))
        .select(*keep, "doc")
    )


def inferred_schema(log: DataFrame) -> DataFrame:
    """One row: ``schema``, the merged type of every message that is one JSON object."""
    return _objects(log).agg(F.schema_of_variant_agg("doc").alias("schema"))


def struct_ddl(variant_schema: str) -> str:
    """A variant type text (``OBJECT<...>``) as a Spark type for ``from_json``.

    Objects become structs; a key that only ever held JSON null becomes a
    string; mixed types stay ``VARIANT``.
    """
    spark_types = {"OBJECT": "STRUCT", "VOID": "STRING"}
    return TYPE_NAME.sub(lambda found: spark_types.get(found[1], found[0]), variant_schema)


def read_json_inferred(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages that are one JSON object, parsed with the schema inferred from all of them.

    The inferred type is a single short text, fetched to the driver to build
    the parse; the messages themselves stay distributed.
    """
    row = inferred_schema(log).first()
    if row is None or row.schema is None:
        return log.select(*keep).where(F.lit(False))
    ddl = struct_ddl(row.schema)
    spark = log.sparkSession
    schema = spark.createDataFrame([], ddl).schema if ddl.startswith("STRUCT<") else None
    if schema is None:
        raise ValueError(f"messages are not JSON objects: {row.schema}")
    return parse_json_objects(log, schema, keep)


def _storable(kind: T.DataType) -> T.DataType:
    """``kind`` with objects that never hold a key as empty maps, since Parquet has no struct without fields."""
    if isinstance(kind, T.StructType):
        if not kind.fields:
            return T.MapType(T.StringType(), T.StringType())
        return T.StructType([T.StructField(f.name, _storable(f.dataType)) for f in kind.fields])
    return T.ArrayType(_storable(kind.elementType)) if isinstance(kind, T.ArrayType) else kind


def read_whole_objects(log: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and the struct ``name`` of every message that is one JSON object, with each key found in any.

    Unlike :func:`read_json_inferred` this keeps values of mixed types as they are (``VARIANT``), and a value that
    doesn't fit its type is an error, never NULL. Whole numbers beyond 2^53 are rounded where
    other messages hold a number with an exponent. Without any object, the struct is an empty map.
    """
    found = inferred_schema(log).first().schema or "VOID"
    ddl = struct_ddl(found) if found.startswith("OBJECT") else "STRUCT<>"
    kind = log.sparkSession.createDataFrame([], f"doc {ddl}").schema["doc"].dataType
    return _objects(log, keep).select(*keep, F.col("doc").cast(_storable(kind)).alias(name))
