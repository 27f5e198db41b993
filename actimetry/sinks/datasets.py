"""Writing Parquet datasets, CSV exports and external catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_new_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet dataset; fails if ``path`` exists. Returns the read-back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet dataset at ``path`` with ``df``. Returns the read-back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    max_rows: int | None = None,
) -> DataFrame:
    """Write ``df`` sorted by ``order`` as CSV files with a header; fails if ``path`` exists.

    Part files follow the sort, so reading them in name order gives the rows
    in order. ``max_rows`` keeps only the first rows of that order. Returns the
    files read back with the header and ``df``'s schema.
    """
    ordered = df.orderBy(*order)
    if max_rows is not None:
        ordered = ordered.limit(max_rows)
    ordered.write.mode("errorifexists").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


def create_external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create catalog table ``name`` stored as Parquet at ``path`` from ``df``.

    Fails if the table already exists. Dropping the table later leaves the
    files in place, as for any external table.
    """
    df.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """``ordinal, column_name, data_type`` of catalog table ``name``, in column order."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")
