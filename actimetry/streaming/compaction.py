"""Merging the small files that incremental landing leaves behind.

Landing adds a folder of small files for every micro-batch. Compaction copies
finished batches into few large files of a versioned table. Readers take the
compacted rows and the batches after them, so they see the same events before,
during and after, and landing goes on meanwhile. A run that stops halfway has
changed nothing.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actimetry.plans.game_events import TYPE_DATASETS
from actimetry.streaming.batches import BATCH_COLUMN
from actimetry.streaming.game_ingest import INGESTED_COLUMNS, INGESTED_SCHEMA
from actimetry.streaming.versions import PART, VersionedTable

ALL_EVENTS = "all_events"
TARGET_BYTES = 128 * 1024 * 1024


class LandedDataset:
    """One dataset of the landing: ``landed`` holds its batches, ``path`` what is compacted so far."""

    def __init__(self, spark: SparkSession, landed: str, path: str, of: Column | None = None) -> None:
        schema = f"{INGESTED_SCHEMA}, {BATCH_COLUMN} long" + (", dataset string" if of is not None else "")
        self.batches = spark.read.schema(schema).parquet(landed).where(F.lit(True) if of is None else of)
        self.table = VersionedTable(spark, path, INGESTED_SCHEMA)

    def read(self) -> DataFrame:
        """Every event once, whether compacted or not."""
        later = self.batches.where(F.col(BATCH_COLUMN) > self.table.version())
        return self.table.read().union(later.select(*INGESTED_COLUMNS))

    def compact(self, last_batch: int, target: int = TARGET_BYTES) -> None:
        """Merge the batches up to ``last_batch``, and what is compacted in less than one full file, into files of ``target`` bytes."""
        done = self.table.version()
        new = self.batches.where((F.col(BATCH_COLUMN) > done) & (F.col(BATCH_COLUMN) <= last_batch))
        if last_batch <= done:
            return
        small = [part for part in self.table.folders() if _stored_bytes(self.table.read([part])) < target]
        size = _stored_bytes(new) + (_stored_bytes(self.table.read(small)) if small else 0)
        rows = self.table.read(small).union(new.select(*INGESTED_COLUMNS)) if small else new.select(*INGESTED_COLUMNS)
        name = str(last_batch)
        self.table.replace(
            last_batch, rows.coalesce(max(-(-size // target), 1)).withColumn(PART, F.lit(name)), [name] if size else [], small
        )


def _stored_bytes(stored: DataFrame) -> int:
    """The size of the files behind ``stored`` that hold rows."""
    files = stored.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def finished_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that the streaming query with this ``checkpoint`` has finished; -1 without one."""
    finished = spark.read.text(posixpath.join(checkpoint, "commits")).select(F.col("_metadata.file_name").try_cast("long").alias("batch"))
    return finished.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def landed_datasets(spark: SparkSession, all_events: str, types_root: str, path: str) -> dict[str, LandedDataset]:
    """The all-events dataset and those of each event type, compacted under ``path``."""
    typed = {
        name: LandedDataset(spark, types_root, posixpath.join(path, name), F.col("dataset") == name)
        for name in TYPE_DATASETS.values()
    }
    return {ALL_EVENTS: LandedDataset(spark, all_events, posixpath.join(path, ALL_EVENTS)), **typed}


def compact_landing(spark: SparkSession, all_events: str, types_root: str, checkpoint: str, path: str, target: int = TARGET_BYTES) -> None:
    """Compact what landing has finished, each dataset on its own."""
    last = finished_batch(spark, checkpoint)
    for dataset in landed_datasets(spark, all_events, types_root, path).values():
        dataset.compact(last, target)


def read_landing(spark: SparkSession, all_events: str, types_root: str, path: str) -> DataFrame:
    """The events of all datasets, compacted or not, with the name of their ``dataset``."""
    named = landed_datasets(spark, all_events, types_root, path).items()
    return reduce(DataFrame.union, [d.read().select(F.lit(name).alias("dataset"), "*") for name, d in named])
