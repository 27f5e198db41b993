"""Share of rows that satisfy a predicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percentage_expr(predicate: Column) -> Column:
    """Aggregate: ``100 * rows where predicate is true / all rows`` as a double.

    Rows where the predicate is NULL count in the denominator only. The result
    is NULL for empty input.
    """
    return F.try_divide(F.count_if(predicate).cast("double") * F.lit(100.0), F.count(F.lit(1)))


def percentage_where(df: DataFrame, predicate: Column, name: str = "percentage") -> DataFrame:
    """One row holding :func:`percentage_expr` of ``predicate`` over ``df``."""
    return df.agg(percentage_expr(predicate).alias(name))
