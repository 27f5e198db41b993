"""The text operators over the tables of a folder.

Every function takes ``(spark, folder)`` and returns a DataFrame. The folder
holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actimetry.llm import (
    boilerplate,
    decontamination,
    fill_in_middle,
    hard_negatives,
    language_id,
    main_text,
    mixing,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    toxicity,
    url_reputation,
)
from actimetry.llm.fingerprints import hexadecimal
from actimetry.llm.text import stored
from actimetry.llm.urls import url_host, url_path
from actimetry.sources.tables import read_table

SHARDS = 24

#: Hosts and path starts that are decided by hand.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id; models never learn from these."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 24 shards, and its shard if a 25th joined."""
    text = F.col("text")
    key = [F.col("doc_id")]
    placed = _documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, sharding.numbered_shards(SHARDS)).alias("shard"),
        sharding.shard_of(key, sharding.numbered_shards(SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed: by listed rules, else by how the labelled pages of its host turned out.

    The number in a page's path names its document; a page is bad if that
    document is labelled toxic or of low quality.
    """
    labels = (
        read_table(spark, folder, "labels")
        .groupBy(F.col("doc_id").alias("document"))
        .agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    )
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", F.when(document != "", document).cast("long").alias("document")
    )
    judged = url_reputation.judge_urls(pages.join(labels, "document", "left"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    documents = _documents(spark, folder).select("doc_id", "text", "lang")
    model = language_id.fit(documents.where(~_held_out(F.col("doc_id"))))
    predicted = language_id.predict(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its group of near duplicates."""
    grouped = simhash.group_near_duplicates(_documents(spark, folder).select("doc_id", "text"))
    return grouped.select("doc_id", hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a document that holds a passage of a benchmark item, up to one edit in ten characters."""
    return decontamination.find_passages(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is by its nearest labelled examples, none of them held out."""
    documents = _documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = documents.where(~_held_out(F.col("doc_id")))
    # Labels grow with the documents, so they are never broadcast.
    index = toxicity.fit(known.join(labels.hint("merge"), "doc_id"), texts=known)
    return toxicity.score(documents, index).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def page_text_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every page without those that its site repeats on more than one page in fifty."""
    lines = boilerplate.html_lines(F.col("html")).alias("lines")
    # Splitting pages costs more than reading their lines again.
    pages = stored(read_table(spark, folder, "pages").select("page_id", "url", lines))
    kept = boilerplate.drop_site_lines(pages, url_host(F.col("url")), F.col("lines"))
    return kept.select("page_id", "url", F.col("site").alias("host"), "text", "n_lines", "n_dropped")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights 1, 2, 3 takes."""
    documents = _documents(spark, folder).select("doc_id", "text", "source")
    mixed = mixing.mix(documents, key=["doc_id", "text"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The length, symbol and repetition counts of every document, and whether it passes the quality rules."""
    judged = quality_rules.judge(_documents(spark, folder).select("doc_id", "text"))
    return judged.drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that occur elsewhere."""
    text = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cut = repeated_passages.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return cut.select(
        "doc_id",
        text.alias("n_bytes"),
        (text - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between lines and rearranged for training to fill the gap, as digests."""
    cut = fill_in_middle.transform(_documents(spark, folder).select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh has the next label, as if mislabelled."""
    number = F.col("vec_id")
    label = F.when(number % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.mine_hard_negatives(rows, number % 100 == 0)
