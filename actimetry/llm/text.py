"""Column expressions and storage steps shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def carried(rows: DataFrame, *added: str) -> Column:
    """The columns of ``rows`` as one struct named ``row``, without those an operator adds under the names ``added``.

    Working columns can't clash with the caller's while those are packed; an
    added column replaces one of the same name.
    """
    names = {name.lower() for name in added}
    kept = [F.col(f"`{name}`") for name in rows.columns if name.lower() not in names]
    return F.struct(*kept or [F.lit(None).alias("_none")]).alias("row")


def joinable(rows: DataFrame, most: int = 100_000) -> DataFrame:
    """Stored ``rows`` to join with a large table: broadcast if there are at most ``most``, else left to Spark."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the session's checkpoint folder, so later steps read them instead of repeating work.

    The folder is the one named by ``spark.checkpoint.dir``, which all
    executors must share: the rows outlive a lost executor.
    """
    spark: SparkSession = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()
