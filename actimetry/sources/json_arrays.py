"""Files that each hold one JSON array of documents, split into one message per element.

An array laid out with one object per line, as most exports write it, is read
line by line (:func:`split_json_array_lines`): Spark cuts large files into many
tasks. Any other layout needs its file read whole by one task
(:func:`split_json_arrays`), which suits many small files. Either way an element
becomes compact single-line JSON text in its original key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actimetry.functions.jsonfns import is_one_object


def split_json_arrays(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """One row per array element of every file under ``path``: ``message`` string.

    A file that is not one JSON array fails the job; with ``strict=False`` it
    is skipped instead.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    mode = "FAILFAST" if strict else "PERMISSIVE"
    elements = F.from_json(F.col("value"), "array<string>", {"mode": mode})
    return files.select(F.explode(elements).alias("message"))


#: A line of an array: its bracket or comma, one object, its comma or bracket.
ARRAY_LINE = r"^\s*[\[,]?\s*(\{.*\})\s*[,\]]?\s*$"


def split_json_array_lines(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """One row per array element of every file under ``path``, each object on a line of its own: ``message`` string.

    Lines with only brackets, commas or blanks hold no element. Any other line
    fails the job; with ``strict=False`` it is skipped instead. Files whose objects
    span lines need :func:`split_json_arrays`.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(~F.col("value").rlike(r"^[\s\[\],]*$"))
    element = F.regexp_extract("value", ARRAY_LINE, 1)
    compact = F.get(F.from_json(F.concat(F.lit("["), element, F.lit("]")), "array<string>"), F.lit(0))
    message = F.when(is_one_object(element), compact)
    if strict:
        message = F.coalesce(message, F.raise_error(F.concat(F.lit("not one object on a line (split_json_arrays reads other layouts): "), F.left("value", F.lit(80)))))
    return lines.select(message.alias("message")).where(F.col("message").isNotNull())
