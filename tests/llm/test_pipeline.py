"""Stages of the corpus pipeline on small tables. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actimetry.llm import simhash

WORDS = {
    "en": "the river house and water with stone over green morning light from winter".split(),
    "de": "der fluss haus und wasser mit stein über grün morgen licht vom winter".split(),
}
DOCUMENT = (
    "doc_id long, text string, lang string, source string, size string, score string, `group` string, "
    "target string, _start string, copies string, place string, lang_pred string, `a.b` string"
)
#: Columns named like those that the stages work with.
OWN = ("size", "score", "group", "target", "_start", "copies", "place", "lang_pred", "`a.b`")


def document(i, text, lang="en", source="web"):
    return (i, text, lang, source, *(f"{name} of {i}" for name in OWN))


def prose(lang, seed):
    draw = random.Random(f"{lang} {seed}")
    return " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(50)) for _ in range(80))


@pytest.fixture()
def documents(spark):
    rows = [document(i, prose(lang, i), lang, lang) for i in range(40) for lang in ("de" if i % 2 else "en",)]
    rows += [document(50, prose("en", 0)), document(51, prose("en", 0)), document(2, prose("en", 2), "en", "en")]
    rows += [document(None, prose("en", 60), None, None), document(60, None), document(61, ""), document(62, "1 2")]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, prose("de", 1)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_leave_own_columns_alone(spark, documents, folder, name, stage):
    found = stage(spark, documents, folder)
    assert found.columns == documents.columns + ["shard"] * (stage is corpus_pipeline.sharded)
    for row in found.collect():
        assert row[4 : 4 + len(OWN)] == document(row.doc_id, "")[4:]


def test_all_stages_in_order(spark, documents, folder):
    documents.write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    # Neither copies, nor the benchmark's passage, nor texts without letters.
    assert not ids & {1, 50, 51, 60, 61, 62}
    assert all(0 <= r.shard < corpus_pipeline.SHARDS for r in rows)


def test_empty_table_stays_empty(spark, documents, folder):
    documents.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_one_row_of_each_group_stays(spark):
    same, other = prose("en", 1), prose("de", 2)
    rows = [(None, same, "x"), (4, same, "b"), (4, same, "a"), (4, same, "a"), (9, same, "a")]
    rows += [(None, other, "p"), (None, other, "p"), (7, None, "n"), (8, "", "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, note string")
    once = simhash.keep_one(documents).collect()
    assert sorted((r.doc_id or 0, r.text) for r in once if r.text) == [(0, other), (4, same)]
    assert [r.doc_id for r in once if not r.text] == [7]
    again = simhash.keep_one(documents.orderBy(F.desc("note")).repartition(5)).collect()
    assert set(again) == set(once)
