"""The text operators against plain versions of the same results. All texts are made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actimetry.llm import boilerplate, decontamination, language_id, main_text, mixing, quality_rules, sharding, simhash, toxicity, url_reputation
from actimetry.llm.components import connected
from actimetry.llm.fingerprints import fingerprint

DOCUMENT = "doc_id long, text string, lang string, source string, size string, row string"
WORDS = {
    "en": "the and of to in that with house water thing under light they would which there".split(),
    "de": "der die und nicht mit eine haus wasser schön über licht sie würde welche zwischen".split(),
}
ODD = [None, "", " \n ", "12 34 !!", "a", "ü", "wort " * 3000]


def prose(lang, count, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=count))


def table(spark, rows):
    """Documents from (doc_id, text, source), with columns whose names the operators use themselves."""
    full = [(i, t, None if t is None else "en", s, "own", "own") for i, t, s in rows]
    return spark.createDataFrame(full, DOCUMENT)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 2 else "s") for i, t in enumerate(ODD)]
    return table(spark, [*rows, *rows, (None, "x y", None), (None, None, "s")])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def operators(spark):
    benchmark = spark.createDataFrame([(1, prose("en", 40, 1)), (2, None), (3, "short")], "item_id long, text string")
    model = language_id.fit(table(spark, [(i, prose("en", 50, i), "s") for i in range(9)]))
    return {
        "language": lambda d: language_id.predict(d, model),
        "language without a model": lambda d: language_id.predict(d, None),
        "groups": lambda d: simhash.group_near_duplicates(d),
        "passages": lambda d: decontamination.drop_contaminated(d, benchmark),
        "mix": lambda d: mixing.mix(d, key=["doc_id", "text"]),
        "slots": lambda d: sharding.with_slots(
            d.withColumn("shard", sharding.shard_of([F.col("doc_id")], sharding.numbered_shards(5))), "shard", ["doc_id", "text"]
        ),
        "site lines": lambda d: boilerplate.drop_site_lines(d, F.col("source"), boilerplate.text_lines(F.col("text"))),
        "main text": lambda d: main_text.extract_main_text(d, html="text"),
        "toxicity": lambda d: toxicity.score(d, toxicity.fit(d.withColumn("label", F.lit(1)))),
        "quality": lambda d: quality_rules.judge(d),
        "urls": lambda d: url_reputation.judge_urls(d.withColumn("bad", F.lit(None)), {"com/": "allow"}, url="text"),
    }


def test_every_row_survives_odd_and_empty_tables(spark, odd, empty):
    for name, run in operators(spark).items():
        assert run(odd).count() == odd.count(), name
        assert run(empty).count() == 0, name
        assert {"doc_id", "lang", "row"} <= set(run(odd).columns), name
        assert len(set(run(odd).columns)) == len(run(odd).columns), name


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(lang, 60, i), lang) for i in range(60) for lang in WORDS]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(documents.where("doc_id < 40"))
    found = language_id.predict(documents.where("doc_id >= 40").withColumn("truth", F.col("lang")), model)
    assert found.where("lang_pred != truth").count() == 0
    assert found.where("score <= 0.5 or score > 1").count() == 0


def test_pipeline_corrects_a_wrong_language(spark):
    rows = [(2 * i + n, prose(lang, 60, i), lang) for i in range(40) for n, lang in enumerate(WORDS)]
    rows += [(100, prose("de", 60, 100), "en"), (101, prose("en", 60, 101), None), (102, "12 34", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, documents, "").collect()}
    assert found == {i: lang for i, _, lang in rows[:80]} | {100: "de", 101: "en"}


def test_a_filter_on_the_language_codes_no_text_twice(spark, capsys, monkeypatch):
    monkeypatch.setattr(language_id, "TEXTS", 7)
    rows = [(2 * i + n, prose(lang, 60, i), lang) for i in range(40) for n, lang in enumerate(WORDS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = corpus_pipeline.known_language(spark, documents, "")
    known.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id: r.lang for r in known.collect()} == {i: lang for i, _, lang in rows}


def test_code_length_by_hand(spark):
    counts = language_id._counts(1)(iter([pd.DataFrame({"lang": ["x"], "text": ["abab"]})]))
    model = language_id._build(next(counts), 1, 1)
    # After "a", "b" came twice and nothing else: 2 / (2 + 1). "c" pays two escapes: 1 / 3, then order 0.
    seen = Counter("abab")
    known = np.exp2(-model.code_lengths([b"ab"])[0, 0] + model.code_lengths([b"a"])[0, 0])
    assert known == pytest.approx(2 / 3, rel=1e-6)
    escaped = np.exp2(-model.code_lengths([b"ac"])[0, 0] + model.code_lengths([b"a"])[0, 0])
    total, kinds = sum(seen.values()), len(seen)
    assert escaped == pytest.approx(1 / 3 * kinds / (total + kinds) / 256, rel=1e-6)


def test_code_lengths_do_not_depend_on_slices(spark, monkeypatch):
    texts = [prose("en", n, n).encode() for n in (1, 40, 3, 200)]
    model = language_id.fit(table(spark, [(i, prose("en", 50, i), "s") for i in range(9)]))
    whole = model.code_lengths(texts)
    monkeypatch.setattr(language_id, "SLICE", 64)
    assert abs(model.code_lengths(texts) - whole).max() < 1e-3


@pytest.mark.parametrize(("distance", "crowd"), [(0, 128), (1, 128), (2, 128), (2, 2), (3, 2)])
def test_links_connect_all_near_fingerprints(spark, distance, crowd):
    draw = random.Random(distance)
    found = {draw.getrandbits(64) for _ in range(40)}
    for start in list(found)[:10]:
        for _ in range(12):
            for _ in range(draw.randint(1, 3)):
                start ^= 1 << draw.randrange(64)
            found.add(start)
    signed = [simhash._signed(x) for x in found]
    distinct = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = simhash.links(distinct, distance, crowd)
    roots = {r.node: r.root for r in connected(links).collect()}
    least = {x: x for x in signed}

    def top(x):
        while least[x] != x:
            x = least[x]
        return x

    for x in signed:
        for y in signed:
            if ((x ^ y) & (2**64 - 1)).bit_count() <= distance:
                a, b = top(x), top(y)
                least[max(a, b)] = min(a, b)
    assert {x: roots.get(x, x) for x in signed} == {x: top(x) for x in signed}


def test_one_of_each_group_stays(spark):
    text = prose("en", 200, 5)
    rows = [(9, text, "s"), (3, text.upper(), "s"), (3, text.upper(), "s"), (5, prose("en", 200, 6), "s"), (None, "", "s"), (7, None, "s")]
    assert sorted(r.doc_id for r in simhash.keep_one(table(spark, rows)).collect()) == [3, 5, 7]
    assert fingerprint(text, 3) == fingerprint(text.upper(), 3)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in connected(links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_passages_with_edits_are_found_in_place(spark):
    item = prose("de", 30, 3)
    changed = item[:40] + "x" + item[41:90] + item[91:]
    before, after = prose("de", 80, 4), prose("en", 5000, 5)
    texts = [f"{before} {item.upper()} {after}", f"{before} {changed}", item[:150], before, item[:50] + before]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(documents, benchmark).collect()}
    assert sorted(found) == [0, 1, 2]
    assert (found[0].item_id, found[0].begin, found[0].end, found[0].edits) == (7, len(before) + 1, len(before) + 1 + len(item), 0)
    assert found[1].begin == len(before) + 1 and 1 <= found[1].edits <= 2


@pytest.mark.parametrize("edits", [0, 12])
def test_passages_are_found_from_every_place_of_an_item(edits):
    draw = random.Random(6)
    item, around = prose("de", 60, 6), prose("en", 40, 7)
    index = decontamination.PassageIndex.build([7], [item], 0.1)
    for first in range(len(item) - 119):
        quote = list(item[first : first + 120])
        for place in draw.sample(range(120), edits):
            quote[place] = "#"
        found = index.find([around, f"{around} {''.join(quote)} {around}", around])
        assert [len(spans) for spans in found] == [0, 1, 0], first
        if not edits:
            (_, begin, end, changed), place = found[1][0], len(around) + 1
            # Characters around the quote may equal the item's by chance.
            assert abs(begin - place) <= 12 and abs(end - place - 120) <= 12 and changed < 12, first


def test_alignment_against_plain_edit_distance():
    draw = random.Random(1)
    characters = decontamination._characters
    for _ in range(60):
        segment, region = ("".join(draw.choices("abc", k=n)) for n in (draw.randint(3, 9), draw.randint(3, 15)))
        row = [0] * (len(region) + 1)
        for i, x in enumerate(segment, 1):
            row, above = [i], row
            for j, y in enumerate(region, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        found = decontamination.aligned(characters(segment), characters(region), 3)
        assert (found[2] if found else None) == (min(row) if min(row) <= 3 else None)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    draw = random.Random(2)
    rows = [(i, prose("en", draw.randint(1, 30), i), f"s{min(i % 40, 4)}" if i % 7 else None) for i in range(3000)]
    documents = table(spark, rows)
    mixed = mixing.mix(documents, key=["doc_id", "text"])
    found = mixed.select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    again = mixing.mix(documents.repartition(7), key=["doc_id", "text"])
    assert {r.doc_id: r.copies for r in found} == {r.doc_id: r.copies for r in again.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    # The plain version shares the excess again and again.
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    want, total = {}, sum(sizes.values())
    while len(want) < len(names):
        left = [s for s in names if s not in want]
        share = (total - sum(want.values())) / sum(weight[s] for s in left)
        full = [s for s in left if share * weight[s] > 3 * sizes[s]]
        want |= {s: 3 * sizes[s] for s in full} if full else {s: share * weight[s] for s in left}
    for s in names:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 15


def test_shards_follow_weights_and_move_only_into_a_new_one(spark):
    keys = spark.range(20_000)
    old, new = sharding.numbered_shards(24), sharding.numbered_shards(25)
    placed = keys.select(sharding.shard_of([F.col("id")], old).alias("old"), sharding.shard_of([F.col("id")], new).alias("new"))
    assert placed.where("old != new and new != 24").count() == 0
    counts = [r["count"] for r in placed.groupBy("old").count().collect()]
    assert len(counts) == 24 and max(counts) < 1.3 * 20_000 / 24
    # A heavier shard moves rows only within or into its own region.
    heavy = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in old]
    moved = keys.select(sharding.shard_of([F.col("id")], old).alias("old"), sharding.shard_of([F.col("id")], heavy).alias("new")).where("old != new")
    assert moved.where("new >= 12").count() == 0 < moved.count()


def test_site_lines_by_share(spark):
    rows = [(i, f"menu\nstory {i}\n{'rare' if i < 4 else 'end'}", "a") for i in range(100)] + [(200 + i, "menu\nown", "b") for i in range(3)]
    kept = boilerplate.drop_site_lines(table(spark, rows), F.col("source"), boilerplate.text_lines(F.col("text")), most_share=0.05)
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[0] == "story 0\nrare" and texts[50] == "story 50" and texts[200] == "menu\nown"


@pytest.mark.parametrize(("pages", "copies"), [(200, 5), (150, 50), (12, 6), (3, 2)])
def test_copied_articles_are_no_site_lines(spark, pages, copies):
    article = f"{prose('en', 40, 0)}\n{prose('en', 30, 1)}"
    own = [article if i < copies else prose("en", 30, i + 2) for i in range(pages)]
    rows = [(i, f"menu\nseen {i} times\n{text}\nimprint", "a") for i, text in enumerate(own)]
    kept = boilerplate.drop_site_lines(table(spark, rows), F.col("source"), boilerplate.text_lines(F.col("text")))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: f"seen {i} times\n{text}" for i, text in enumerate(own)}


def test_long_notice_on_every_page_is_dropped(spark):
    notice = "We use cookies. " * 30
    rows = [(i, f"menu\n{notice}\nshort text {i}", "a") for i in range(50)]
    kept = boilerplate.drop_site_lines(table(spark, rows), F.col("source"), boilerplate.text_lines(F.col("text")))
    assert {r.text for r in kept.collect()} == {f"short text {i}" for i in range(50)}


def test_copies_that_differ_in_their_longest_line_stay(spark):
    shared = [prose("en", 30 + i, i) for i in range(5)]
    article = lambda i: "\n".join([prose("de", 45, 900 + i), *shared])
    own = [article(i) if i < 6 else prose("en", 40, i + 50) for i in range(200)]
    rows = [(i, f"menu\n{text}", "a") for i, text in enumerate(own)]
    kept = boilerplate.drop_site_lines(table(spark, rows), F.col("source"), boilerplate.text_lines(F.col("text")))
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(own))


@pytest.mark.parametrize(("pages", "holding", "dropped"), [(1, 1, False), (2, 2, True), (3, 3, True), (3, 2, False), (4, 3, True), (4, 2, False)])
def test_site_lines_of_small_sites(spark, pages, holding, dropped):
    own = [prose("en", 30, i) for i in range(pages)]
    rows = [(i, f"{text}\nnotice" if i < holding else text, "a") for i, text in enumerate(own)]
    kept = boilerplate.drop_site_lines(table(spark, rows), F.col("source"), boilerplate.text_lines(F.col("text")))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: own[i] if dropped else text for i, text, _ in rows}


def test_lines_after_an_empty_drawing(spark):
    page = spark.createDataFrame([("<p>One<svg class=x/></p><p>Two<svg><title>no</title></svg></p>",)], "html string")
    assert page.select(boilerplate.html_lines(F.col("html"))).first()[0] == ["One", "Two"]


def test_host_reputation_shrinks_towards_the_domain(spark):
    rows = [("http://bad.one.com/", True)] * 60 + [("http://good.two.com/", False)] * 60 + [("http://new.one.com/", None), ("http://few.two.com/x", True), (None, None)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    found = {r.host: r for r in url_reputation.judge_urls(pages, {"two.com/x": "block"}).collect()}
    assert found["bad.one.com"].verdict == "block" and found["good.two.com"].verdict == "allow"
    assert found["new.one.com"].bad_share > found["few.two.com"].bad_share
    assert (found["few.two.com"].rule, found["few.two.com"].verdict, found[""].path) == ("two.com/x", "block", "")


def test_repeated_words_against_windows(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 60))) for _ in range(80)]
    found = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})


def test_main_text_of_an_unseen_layout():
    page = (
        "<body><div class=menu><a href=/>Home</a></div><article><h1>Title</h1><p>First &amp; best,  one\nline.<p>No.</article>"
        "<section id=comments><p>I read this, and I liked the whole of it.</p></section><footer>Imprint</footer>"
    )
    assert main_text.extract([page, "", "<p"], main_text.trained()) == ["Title First & best, one line. No.", "", ""]


@pytest.mark.parametrize(
    "start",
    [
        "<html><head><title>No</title><style>p {}</style>\n<meta charset=utf-8>",
        "<body><svg class=logo />",
        "<body><svg><path d=''/><text>No</text></svg>",
        "<body><button>No",
        "<body><button><div>No</div></button>",
        "<body><select><option>No<option>No",
    ],
)
@pytest.mark.parametrize("end", ["", "<button>No</button><select><option>No</select><svg><text>No</text></svg>"])
def test_pages_with_tags_left_open(start, end):
    page = main_text.parse(f"{start}<article><p>First.<p>Last.</article>{end}")
    assert [t for t in page.text if t] == ["First.", "Last."]


def test_text_ends_an_open_head():
    assert [t for t in main_text.parse("<head><title>No</title> Some <b>text").text if t] == [" Some text"]


def test_nearest_examples_are_exact(spark):
    draw = random.Random(4)
    terms = [f"t{i}" for i in range(12)]
    rows = [(i, " ".join(draw.choices(terms, k=4)), i % 2) for i in range(400)]
    known = {t.encode(): n for n, t in enumerate(terms)}
    idf = np.linspace(1, 2, 12)
    held = [(i, y, *zip(*sorted(Counter(known[w.encode()] for w in t.split()).items()), strict=True)) for i, t, y in rows]
    index = toxicity.LabelledIndex.build(known, idf, pd.DataFrame(held, columns=["id", "label", "term", "times"]), 0.5)

    def vector(counts):
        v = np.zeros(12)
        for t, n in counts.items():
            v[t] = n * idf[t]
        return v / np.linalg.norm(v)

    every = np.array([vector(dict(zip(t, n, strict=True))) for _, _, t, n in held])
    for _ in range(30):
        query = dict(Counter(draw.choices(range(12), k=3)))
        cosines = index.nearest(query, 10)[1]
        assert cosines == pytest.approx(sorted(every @ vector(query), reverse=True)[:10])


def test_texts_compared_together_find_what_each_finds_alone():
    draw = random.Random(5)
    # Two terms in many examples, and 200 in few.
    texts = [[*draw.choices(range(2), k=3), *draw.choices(range(2, 202), k=4)] for _ in range(300)]
    idf = np.linspace(1, 2, 202)
    held = [(i, i % 2, *zip(*Counter(t).items(), strict=True)) for i, t in enumerate(texts)]
    known = {f"t{n}".encode(): n for n in range(202)}
    index = toxicity.LabelledIndex.build(known, idf, pd.DataFrame(held, columns=["id", "label", "term", "times"]), 0.5)
    every = np.array([np.bincount(t, minlength=202) * idf for t in texts])
    every /= np.linalg.norm(every, axis=1)[:, None]

    some = [*range(0, 300, 10)]
    together = index.nearest_to_each([Counter(texts[i]) for i in some] + [Counter()], 10)
    assert len(together.pop()[0]) == 0
    for i, (numbers, cosines) in zip(some, together, strict=True):
        assert cosines == pytest.approx(sorted(every @ every[i], reverse=True)[:10])
        assert cosines == pytest.approx((every @ every[i])[index.ids[numbers]])
        alone = index.nearest(Counter(texts[i]), 10)
        assert (alone[0] == numbers).all() and (alone[1] == cosines).all()
    assert [s for s, _ in index.score(["", "unknown", "t0 t5"], 3)][:2] == [0.5, 0.5]


def test_a_copy_finds_its_example_whatever_its_words(spark):
    # Every third text is toxic by an insult of its own (made up), so no term is tied to the label.
    rows = [(i, f"{prose('en', 30, i)} insult{i}", int(i % 3 == 0)) for i in range(300)]
    index = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    for i, text, _ in rows[:60]:
        counts = Counter(index.terms[w] for w in toxicity._terms(text))
        numbers, cosines = index.nearest(counts, 5)
        assert index.ids[numbers[0]] == i and cosines[0] == pytest.approx(1)


def test_terms_are_told_by_columns_as_one_by_one():
    texts = [
        "".join(map(chr, range(1, 256))), "É é İ ß straße\u2003x\u00a0y\x1cz", "b,a;B  a\t\r\n\x0b\x0cC", "", " . ", None, "unknown words", "a"
    ]
    names = sorted({w for text in texts[:5] for w in toxicity._terms(text)} | {b"d"})
    found = toxicity._known_terms(pa.array(texts, pa.string()), pa.array([n.decode() for n in names], pa.string()))
    assert found.to_pylist() == [sorted({names.index(w) for w in toxicity._terms(text or "") if w in names}) for text in texts]
    assert toxicity._known_terms(pa.array([], pa.string()), pa.array([], pa.string())).to_pylist() == []


def test_labels_meet_terms_instead_of_texts(spark):
    rows = [(i % 90 if i % 7 else None, prose("en", 12, i) if i % 11 else None) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 13 == 0 else i % 3 % 2) for i in range(0, 200, 2)], "doc_id long, label int")
    labelled = documents.join(labels, "doc_id")
    whole = toxicity.fit(labelled)
    # Only whether a text is there is read from the join.
    bare = labelled.withColumn("text", F.when(F.col("text").isNotNull(), ""))
    apart = toxicity.fit(bare, texts=documents)

    def content(index):
        weights = {w: sorted(zip(index.ids[index.example[a:b]], index.weight[a:b], strict=True)) for w, n in index.terms.items() for a, b in [index.first[n : n + 2]]}
        return index.share, sorted(zip(index.ids, index.labels, strict=True)), {w: index.idf[n] for w, n in index.terms.items()}, weights

    assert content(apart) == content(whole)
    assert len(whole.ids) > len(set(whole.ids)) > 20


def test_toxic_texts_by_their_words(spark):
    rows = [(i, prose("en", 40, i) + (" Grumblefrog!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    index = toxicity.fit(documents.where("doc_id < 300"))
    found = toxicity.score(documents.where("doc_id >= 300"), index)
    assert found.where("(score >= 0.5) != (label = 1)").count() == 0
    assert found.where("label = 1 and size(evidence) = 0").count() == 0


HEADLINE = "<h1>The headline of it</h1>" + "".join(
    f"<p>{n} words make a sentence, and one more of them follows here. Then it goes on for a while.</p>" for n in ("One", "Two", "Three", "Four")
)
NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
END = '<div class="sidebar"><p>Read our new letter every week.</p></div><footer>Imprint and legal things</footer>'


@pytest.mark.parametrize(
    "names", ["no-sidebar", "has-sidebar", "header-fixed", "comments-open", "footer-widgets", "ad-free", "social", "content-sidebar-wrap"]
)
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>", '<div class="post has-comments">{}</div>'])
@pytest.mark.parametrize(
    "page", ['<body class="{names}">{nav}{article}{end}', '<body>{nav}<div class="{names}">{article}</div>{end}', "<body><form>{nav}{article}{end}</form>"]
)
def test_names_around_a_page_do_not_reject_its_article(names, article, page):
    html = page.format(names=names, nav=NAV, article=article.format(HEADLINE), end=END)
    expected = " ".join(re.sub("<[^>]*>", " ", HEADLINE).split())
    assert main_text.extract([html], main_text.trained()) == [expected]


def test_prose_of_other_languages_is_kept(spark):
    italian = "la casa è vicina al mare e il vento porta la sabbia fino alla porta che non si chiude mai del tutto mentre"
    russian = "дом стоит у моря и ветер несёт песок до самой двери которая никогда не закрывается до конца потому что"
    texts = [" ".join(f"{w}{i if n % 4 == 0 else ''}" for i in range(5) for n, w in enumerate(t.split())) for t in (italian, russian)]
    texts.append(" ".join(f"word{i}x" for i in range(100)))
    found = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.kept for r in sorted(found)] == [True, True, False]


def test_texts_without_characters_are_judged(spark):
    rows = [(1, ""), (2, None), (3, " \n"), (4, " ".join(f"word{i}x" for i in range(20)))]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in sorted(found)] == [(0, True, False)] * 3 + [(20, False, True)]
