"""Parquet tables that change while others read them.

A table consists of parts. New content of a part goes to a new folder, and one
small file then names the folders that count from now on. Spark makes that file
visible at once or not at all, so readers see every change whole. Whatever a
stopped run left unnamed is never read. Parts that don't change keep their
files. Replaced files stay, as others may still read them; the folders of
``data`` that :meth:`VersionedTable.folders` doesn't name can go after that.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
NAMED = "version long, part string, folder string"


class VersionedTable:
    """The table under ``path``, with columns ``schema`` (DDL); an empty one if there is none yet."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        self._log = posixpath.join(path, "versions")
        spark.createDataFrame([], NAMED).write.mode("ignore").parquet(self._log)

    def _named(self) -> DataFrame:
        return self.spark.read.schema(NAMED).parquet(self._log)

    def version(self) -> int:
        """The last version; -1 for a new table."""
        return self._named().agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]

    def folders(self) -> dict[str, str]:
        """The folder of every part."""
        latest = self._named().groupBy(PART).agg(F.max_by("folder", "version").alias("folder"))
        return {r.part: r.folder for r in latest.collect() if r.folder}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """The table as it is now, or some of its parts."""
        folders = [f for part, f in self.folders().items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[posixpath.join(self.path, f) for f in folders])

    def replace(self, version: int, rows: DataFrame, parts: Collection[str], gone: Collection[str] = ()) -> None:
        """Make ``rows`` the content of ``parts``, and drop the parts ``gone``, as ``version``.

        ``rows`` has the table's columns and ``part``, and at least one row for each of ``parts``.
        """
        folder = posixpath.join("data", f"version={version}")
        if parts:
            rows.write.mode("overwrite").partitionBy(PART).parquet(posixpath.join(self.path, folder))
        named = [(version, part, posixpath.join(folder, f"{PART}={part}")) for part in parts]
        named += [(version, part, None) for part in gone]
        self.spark.createDataFrame(named, NAMED).coalesce(1).write.mode("append").parquet(self._log)


def merge_batch(
    table: VersionedTable, rows: DataFrame, batch_id: int, key: str, merge: Callable[[DataFrame], DataFrame], buckets: int
) -> None:
    """Merge the ``rows`` of a micro-batch into ``table``, whose parts are ``buckets`` of ``key``.

    ``merge`` turns rows, old and new, into the table's rows; it never needs to see
    rows of other keys. Buckets without new rows stay as they are. A batch that is
    replayed after it was merged changes nothing.
    """
    if batch_id <= table.version():
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")
    rows = rows.persist()
    try:
        changed = [r[0] for r in rows.select(bucket).distinct().collect()]
        if changed:
            merged = merge(table.read(changed).unionByName(rows)).withColumn(PART, bucket)
            # One file for a bucket, or several if it is large.
            table.replace(batch_id, merged.hint("rebalance", PART), changed)
    finally:
        rows.unpersist()
