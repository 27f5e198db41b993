"""SQL over DataFrames registered as session views."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it.

    The view is a name for the lazy plan, so the statement is optimised
    together with ``df``'s own plan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
