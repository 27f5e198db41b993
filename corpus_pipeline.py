"""Turning a document table into shards of training text.

    python -m corpus_pipeline <folder> <output>

:data:`STAGES` lists the steps. Each takes ``(spark, docs, folder)`` and returns
the documents it keeps, with their columns; the last adds the shard. Between
stages the documents are written as Parquet, so a stage that fails can start
again from what the one before it wrote.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actimetry.llm import decontamination, language_id, mixing, sharding, simhash
from actimetry.sinks.locations import fresh_location
from actimetry.sources.tables import read_table

SHARDS = 24


def _with_own_columns(docs: DataFrame, used: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``; those not ``used`` keep their values, whatever columns ``work`` adds."""
    names = [name if name in used else f"own column {i}" for i, name in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language, which becomes their ``lang``.

    Texts that are NULL, empty or have no letter go. Repeated rows stay. If no row has both
    text and ``lang``, no language can be learned and every document goes.
    """

    def known(rows: DataFrame) -> DataFrame:
        found = language_id.predict(rows, language_id.fit(rows))
        return found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred"))

    return _with_own_columns(docs, ("doc_id", "text", "lang"), known)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    NULL ids come last. NULL texts and texts without words are duplicates of each other; of repeated rows one stays.
    """
    return simhash.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``; NULL and empty texts hold none, repeated rows stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights: a document may be left out, or repeated up to three times.

    A NULL ``source`` is a source of its own, NULL texts have no words, and repeated rows are taken or left together.
    """
    used = ("doc_id", "text", "source")
    return _with_own_columns(docs, used, lambda rows: mixing.repeated(mixing.mix(rows, key=["doc_id", "text"])))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its ``shard``, which replaces a column of that name.

    The id alone decides, so repeated rows share a shard, as do all rows with a NULL id.
    """
    return docs.withColumn("shard", sharding.shard_of([F.col("doc_id")], sharding.numbered_shards(SHARDS)))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_by_source),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), source).write.partitionBy("shard").parquet(target)
