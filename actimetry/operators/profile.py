"""Column profile of string columns: non-NULL count, distinct count, top value.

For each column: ``count`` non-NULL values, ``unique`` distinct non-NULL values,
``top`` the most frequent non-NULL value (ties go to the smallest value in
code point order) and ``freq`` its number of occurrences. ``top`` and ``freq``
are NULL for a column with no value, which still gets its row.

Plan: unpivot to ``(column_name, value)``, drop NULLs, count per pair, then
one more aggregate per column. Both aggregates are partial-then-final, so a column
with one dominant value or with millions of distinct values never gathers
its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile ``columns`` of ``df`` → ``column_name, count, unique, top, freq``."""
    cells = df.select(
        [F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(columns)]
    ).unpivot(
        ids=[],
        values=[f"c{i}" for i in range(len(columns))],
        variableColumnName="slot",
        valueColumnName="value",
    )
    per_value = (
        cells.where(F.col("value").isNotNull()).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = per_value.groupBy("slot").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        # The highest count first, then the smallest value.
        F.min_by(F.col("value"), F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    names = df.sparkSession.createDataFrame(
        [(f"c{i}", c) for i, c in enumerate(columns)], "slot string, column_name string"
    )
    # Start from the list of columns so that every column gets a row, even
    # when the input is empty.
    return names.join(per_column, "slot", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )
