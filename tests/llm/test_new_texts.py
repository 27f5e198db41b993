"""Repeated strings, fill-in-middle texts and hard negatives against plain versions. All input is made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from actimetry.llm import fill_in_middle, hard_negatives, jobs, repeated_passages
from actimetry.llm.suffix_array import same_as_previous, suffix_array

ODD = [None, "", "x", "ü\n\n", "a" * 500, "a" * 130, "ab" * 200, "no break", "\n", "with <P> inside\nit", "long line " * 3000]


def made_up_words(draw, count):
    return " ".join("".join(draw.choices("abcdeü", k=draw.randint(1, 7))) for _ in range(count))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"ab\x00\xff"])
def test_suffixes_are_sorted(letters):
    for seed in range(60):
        draw = random.Random(seed)
        text = bytes(draw.choices(letters, k=draw.randint(0, 70)))
        found = suffix_array(np.frombuffer(text, np.uint8), 80).tolist()
        assert found == sorted(range(len(text)), key=lambda i: text[i:])


def test_neighbours_share_their_beginning():
    draw = random.Random(1)
    text = b"".join(draw.choice([b"one two three ", b"four five ", b"six"]) for _ in range(300))
    order, same = same_as_previous(np.frombuffer(text, np.uint8), 80, np.arange(len(text)) <= len(text) - 80)
    strings = [text[i : i + 80] for i in order]
    assert strings == sorted(strings)
    assert same.tolist() == [False, *(a == b for a, b in zip(strings, strings[1:]))]


def without_repeats(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        kept.append(bytes(byte for byte, gone in zip(text, covered) if not gone))
    return kept


@pytest.mark.parametrize(("crowd", "bucket"), [(256, 2_000), (2, 5)])
def test_repeats_go_wherever_they_are(spark, monkeypatch, crowd, bucket):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "BUCKET", bucket)
    draw = random.Random(crowd)
    passages = [made_up_words(draw, 60) for _ in range(3)]
    texts = list(ODD)
    for i in range(50):
        passage = draw.choice(passages)
        part = passage[draw.randrange(len(passage) // 2) : draw.randrange(len(passage) // 2, len(passage))]
        own = [made_up_words(draw, draw.randint(0, 50)) for _ in range(2)]
        texts.append(own[0] + part + own[1] + (draw.choice(passages) if i % 5 == 0 else ""))
    texts += texts[12:14]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(rows, 100).collect()}
    expected = without_repeats([(t or "").encode() for t in texts], 100)
    assert [bytes(found[i].kept) for i in range(len(texts))] == expected
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert len(raw) - len(expected[i]) == sum(s.stop - s.start for s in found[i].removed)


def test_repeats_of_odd_tables(spark):
    schema = "doc_id long, text string, row string, doc string"
    assert repeated_passages.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "y" * 450, "r", "d"), (None, "y" * 450, "r", "d"), (1, None, None, "d")], schema)
    found = repeated_passages.remove_repeats(rows)
    assert sorted(len(r.kept) for r in found.collect()) == [0, 0, 0]
    assert {"row", "doc"} <= set(found.columns)


def test_slices_cover_every_string(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE", 300)
    import pandas as pd

    texts = [made_up_words(random.Random(n), n).encode() for n in (200, 10, 400)]
    batch = pd.DataFrame({"doc": range(3), "twin": 0, "text": texts})
    pieces = pd.concat(repeated_passages._pieces(100)(iter([batch])))
    starts = [(d, s) for d, a, b in zip(pieces["doc"], pieces["first"], pieces["last"]) for s in range(a, b + 1)]
    assert sorted(starts) == [(d, s) for d, t in enumerate(texts) for s in range(len(t) - 99)]


@pytest.mark.parametrize(("unit", "pattern"), [("line", r"[^\n]*\n|[^\n]+"), ("character", r"(?s).")])
def test_units_end_where_a_plain_search_finds_them(unit, pattern):
    for seed in range(300):
        draw = random.Random(seed)
        text = "".join(draw.choices("a\nü漢😀\x00\x0b", k=draw.randint(0, 40)))
        units = re.findall(pattern, text)
        ends = fill_in_middle.UnitEnds(text.encode(), unit)
        assert ends.count == len(units)
        assert [ends.end(k) for k in range(len(units) + 1)] == [len("".join(units[:k]).encode()) for k in range(len(units) + 1)]


def arranged(key, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or "<P>" in text:
        return "plain", text
    if draws[3] % 100 < 50:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = [*ODD, *("\n".join(made_up_words(random.Random(n), 3) for _ in range(n)) for n in range(1, 30))]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    cut = fill_in_middle.transform(rows)
    back = cut.withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: (r.form, r.output) for r in back} == {i: arranged(i, t or "") for i, t in enumerate(texts)}
    assert all(r.back == (r.text or "") and r.row == "own" for r in back)
    assert fill_in_middle.transform(rows.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle.transform(rows, rate=0).select("form").distinct().collect()} == {"plain"}


def test_restoring_searches_each_text_once(spark, capsys):
    # Functions inside a case are evaluated as often as they are written there.
    rows = spark.createDataFrame([("<S>c\n<P>a\n<M>b\n\n", "spm"), ("<P><S><M>", "psm"), ("<P>a$1\\<S>\r\n<M>ü", "psm"), ("<M>x", "plain"), (None, "psm")], "output string, form string")
    back = rows.select(fill_in_middle.restore(F.col("output"), F.col("form")).alias("text"))
    assert [r.text for r in back.collect()] == ["a\nb\n\nc\n", "", "a$1\\ü\r\n", "<M>x", None]
    back.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[0].split("== Analyzed Logical Plan ==")[1]
    assert plan.count("regexp_replace(") == 2 and "split(" not in plan


def best_negatives(rows):
    def usable(row):
        return row[1] is not None and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[2])

    whole = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v in filter(usable, rows)]
    found = set()
    for anchor, label, vector in whole:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, kind) for i, kind, v in whole)
        for positive, near, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found |= {(anchor, near, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("window", [1_024, 8])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, window):
    monkeypatch.setattr(hard_negatives, "WINDOW", window)
    monkeypatch.setattr(hard_negatives, "CELL", 60)
    draw = np.random.default_rng(window)
    centres = draw.normal(size=(4, 6))
    rows = [(i, i % 4, (centres[i % 4] + centres[(i + 1) % 4] * (i % 3) + draw.normal(size=6) * 0.3).tolist()) for i in range(200)]
    rows += [(200 + i, 1, rows[7][2]) for i in range(30)]  # ties
    rows += [(300, None, [1.0] * 6), (310, 1, None), (320, 1, [float("nan")] * 6), (330, 2, [None] * 6), (340, 2, [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == best_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_jobs_return_a_row_for_every_document(spark, sf_small):
    count = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert jobs.documents_without_repeats(spark, sf_small).count() == count
    texts = jobs.fill_in_middle_texts(spark, sf_small)
    assert texts.count() == count
    plain = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert texts.select("doc_id", "restored_sha256").exceptAll(plain).count() == 0
