"""Top-k, top-k per group and ties at an extreme.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own best k rows and only those reach the final merge, so a top-k never
sorts or shuffles the whole input. A row-number filter over a window gets
Spark's window group limit, which also trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; all rows, sorted, when ``k`` is None.

    ``order`` must end with a unique tie-break (usually the group keys) so the
    result is deterministic.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(
    df: DataFrame, k: int, partition_by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """The first ``k`` rows of every group of ``partition_by`` in ``order``."""
    window = Window.partitionBy(*partition_by).orderBy(*order)
    rank = "__rank_in_group"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k).drop(rank)


def rows_at_extreme(df: DataFrame, column: str, which: str = "max") -> DataFrame:
    """Every row whose ``column`` equals the column's maximum (or minimum).

    All ties are kept. The extreme is a scalar subquery: one partial-then-final
    aggregate that Spark runs once and feeds to the filter, with no join and
    no global window.
    """
    if which not in ("max", "min"):
        raise ValueError(f"which must be 'max' or 'min', not {which!r}")
    agg = F.max(column) if which == "max" else F.min(column)
    extreme = df.agg(agg).scalar()
    return df.where(F.col(column) == extreme)
