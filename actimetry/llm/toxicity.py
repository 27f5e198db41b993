"""Scoring texts by their nearest labelled examples.

A text and every example are vectors of TF-IDF weights over all terms; the
examples with the largest cosine vote on the label, each with its cosine as weight. Terms that
labelled texts tie to label 1 weigh more: otherwise language and subject
decide which texts look alike. No term is left out, so a copy of an example finds
it with cosine 1, whatever its words.

The examples are held in an inverted index, and every cosine is computed, so
the nearest ones are exact. Most of that work lies in the few terms that many examples
hold. Their weights form a table, which is multiplied with many texts at once; all
other terms are looked up text by text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import carried, stored

#: A term is common if more than this share of the examples hold it.
COMMON = 1 / 16
#: Texts that are compared at once.
TOGETHER = 64
#: Texts that are split into terms at once.
SPLIT_AT_ONCE = 1_000
#: ASCII punctuation ends a term; letters are compared in lower case.
SPLITTING = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TERMS = bytes(32 if chr(b) in SPLITTING else ord(chr(b).lower()) if b < 128 else b for b in range(256))
#: How sure a term's tie to the label must be, in standard errors, and how much more a term weighs that always comes with it.
STANDARD_ERRORS, BOOST = 2, 20
#: The share of all examples votes as well, with the weight of this cosine.
PRIOR_WEIGHT = 0.5


def _terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERMS).split()


def _ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to its ``stop``, and the range that each belongs to."""
    sizes = stop - first
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - (np.cumsum(sizes) - sizes - first)[of], of


@dataclass(frozen=True)
class LabelledIndex:
    """Labelled examples as an inverted index.

    Example ``i`` has id ``ids[i]``, label ``labels[i]`` and stands for ``stands_for[i]``
    labelled texts, 1 on average. The postings of term ``t`` are ``first[t]`` to ``first[t + 1]`` of
    ``example`` and ``weight``. ``share`` is the share of label 1 among all labelled texts.
    """

    terms: dict[bytes, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray
    first: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    share: float

    @staticmethod
    def build(terms: dict[bytes, int], idf: np.ndarray, examples: pd.DataFrame, share: float) -> LabelledIndex:
        """``examples`` has id, label, and the arrays ``term`` (without repeats) and ``times``."""
        examples = examples.sort_values(["label", "id"])
        labels = examples["label"].to_numpy(np.float64)
        number = np.repeat(np.arange(len(examples), dtype=np.int32), [len(t) for t in examples["term"]])
        term = np.concatenate([np.empty(0, np.int64), *examples["term"]]).astype(np.int64)
        weight = np.concatenate([np.empty(0), *examples["times"]]) * idf[term]
        weight /= np.sqrt(np.bincount(number, weight**2, len(examples)))[number]
        order = np.lexsort((number, term))
        common = labels.mean() if len(labels) else 0
        stands_for = np.where(labels == 1, share / max(common, 1e-9), (1 - share) / max(1 - common, 1e-9))
        first = np.searchsorted(term[order], np.arange(len(terms) + 1))
        return LabelledIndex(terms, idf, examples["id"].to_numpy(np.int64), labels, stands_for, first, number[order], weight[order], float(share))

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of every term in the table of common terms, -1 for others, and that table: a weight for each example."""
        terms = np.flatnonzero(np.diff(self.first) > COMMON * len(self.ids))
        row = np.full(len(self.terms), -1)
        row[terms] = np.arange(len(terms))
        table = np.zeros((len(terms), len(self.ids)))
        postings, of = _ranges(self.first[terms], self.first[terms + 1])
        table[of, self.example[postings]] = self.weight[postings]
        return row, table

    def nearest(self, counts: Mapping[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine (numbers, cosines); ties go to the lower number."""
        return self.nearest_to_each([counts], k)[0]

    def nearest_to_each(self, texts: Sequence[Mapping[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """:meth:`nearest` for up to ``TOGETHER`` texts."""
        row, table = self._common
        # Always of one shape, so that a text's cosines don't depend on how many others come with it.
        common, others = np.zeros((TOGETHER, len(table))), []
        for i, counts in enumerate(texts):
            terms = np.fromiter(counts, dtype=np.int64, count=len(counts))
            weight = np.fromiter(counts.values(), dtype=np.float64, count=len(counts)) * self.idf[terms]
            weight /= np.linalg.norm(weight) or 1
            rows = row[terms]
            rare = rows < 0
            common[i, rows[~rare]] = weight[~rare]
            others.append((terms[rare], weight[rare]))
        found = common @ table
        for cosines, (terms, weight) in zip(found, others, strict=False):
            postings, of = _ranges(self.first[terms], self.first[terms + 1])
            cosines += np.bincount(self.example[postings], weight[of] * self.weight[postings], len(self.ids))
        return [self._first(cosines, k) for cosines in found[: len(texts)]]

    @staticmethod
    def _first(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        near = np.flatnonzero(cosines > 0)
        if len(near) > k:
            # Rounding must not hide an equal cosine.
            near = near[cosines[near] >= np.partition(cosines, -k)[-k] - 1e-9]
        near = near[np.lexsort((near, -cosines[near].round(9)))][:k]
        return near, cosines[near]

    def score(self, texts: Sequence[str], k: int) -> list[tuple[float, list[int]]]:
        """For each of up to ``TOGETHER`` texts the weighted share of label 1 among the nearest examples, and their ids."""
        counted = [Counter(map(self.terms.get, _terms(text))) for text in texts]
        for counts in counted:
            del counts[None]  # terms that no example holds
        scored = []
        for numbers, cosines in self.nearest_to_each(counted, k):
            votes = cosines * self.stands_for[numbers]
            score = (votes @ self.labels[numbers] + PRIOR_WEIGHT * self.share) / (votes.sum() + PRIOR_WEIGHT)
            scored.append((float(score), self.ids[numbers].tolist()))
        return scored


def _known_terms(texts: pa.Array, names: pa.Array) -> pa.Array:
    """The different terms of each text, as in :func:`_terms`, by their places in ``names``; others are left out."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(texts), f"[{re.escape(SPLITTING)}]", " ")
    words = pc.ascii_split_whitespace(spaced)
    # Text and term as one number, so that one sort brings repeats together. Unknown terms come last in each text.
    unknown = len(names)
    place = pc.index_in(pc.list_flatten(words), names).fill_null(unknown).to_numpy()
    pairs = np.sort(pc.list_parent_indices(words).to_numpy().astype(np.int64) * (unknown + 1) + place)
    text, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], unknown + 1)
    text, term = text[term < unknown], term[term < unknown]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(first.astype(np.int32), term.astype(np.int32))


def _distinct_terms(rows: DataFrame, names: Sequence[bytes]) -> DataFrame:
    """``rows`` with ``terms`` instead of ``text``: the places in ``names`` of the different terms of the text."""
    shared = rows.sparkSession.sparkContext.broadcast(pa.array([name.decode() for name in names], pa.string()))

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        # A part of the batch at a time bounds the memory for its words.
        parts = [texts.slice(first, SPLIT_AT_ONCE) for first in range(0, max(len(texts), 1), SPLIT_AT_ONCE)]
        return pa.concat_arrays([_known_terms(part.cast(pa.string()), shared.value) for part in parts])

    return rows.withColumn("terms", places("text")).drop("text")


def term_weights(held: np.ndarray, labelled: np.ndarray, count: int, positive: int) -> np.ndarray:
    """IDF of terms that ``held`` of ``count`` texts hold, ``labelled`` of them with label 1; more for terms tied to it."""
    rate, z = labelled / held, STANDARD_ERRORS
    # The lower end of Wilson's interval, so that rare terms need better evidence.
    sure = (rate + z**2 / 2 / held - z * np.sqrt(rate * (1 - rate) / held + (z / 2 / held) ** 2)) / (1 + z**2 / held)
    tied = np.maximum(sure - min(2 * positive / count, 0.5), 0)
    return np.log((count + 1) / (held + 0.5)) * (1 + BOOST * tied)


def fit(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label", examples: int = 2_000, texts: DataFrame | None = None
) -> LabelledIndex | None:
    """An index of about ``examples`` labelled texts of each label, or all if there are fewer.

    If ``labelled`` is a join of texts with one label for each key, ``texts`` is the
    table of keys and texts that went into it; no text is moved then.

    They are drawn by a hash of the key, the same in every run; terms are
    counted over all labelled texts. Rows with a NULL text or label teach nothing;
    without any others there is no index. Rows with a NULL key are counted, but are no examples.
    """
    rows = labelled.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), (F.col(label) == 1).cast("int").alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isNotNull()
    )
    # Keys and labels are needed three times; they are joined and stored without the texts.
    labels = stored(rows.groupBy("id", "label").agg(F.count("*").alias("times")))
    count, positive = labels.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in (F.col("times"), F.col("times") * F.col("label"))]).first()
    if not count:
        return None
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit("example"), "id"), 11) / F.lit(float(1 << 53))
    alike = F.when(F.col("label") == 1, positive).otherwise(count - positive)
    # A few thousand keys, whatever the number of labelled texts.
    chosen = labels.where(drawn * alike < examples).groupBy("id").agg(F.max("label").alias("label"))
    source = (labelled if texts is None else texts).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    held = source.join(F.broadcast(chosen), "id").toPandas()
    counts = [Counter(_terms(t)) for t in held.pop("text")]
    # Only terms of examples can match, so only those are counted. Common ones get low numbers: lists of those compress well.
    among = Counter(w for c in counts for w in c)
    names = sorted(among, key=lambda w: (-among[w], w))
    place = {w: n for n, w in enumerate(names)}
    # Texts stay where they are; the places of their terms move to the labels.
    known = _distinct_terms(rows, names) if texts is None else _distinct_terms(source, names).join(labels.hint("merge"), "id")
    # A plain explode would first filter out empty lists, and split every text a second time for that.
    each = known.select("label", F.explode_outer("terms").alias("term")).where(F.col("term").isNotNull())
    found = each.groupBy("term").agg(F.count("*").alias("held"), F.sum("label").alias("labelled"))
    found = found.toPandas().sort_values("term")
    idf = term_weights(found["held"].to_numpy(np.float64), found["labelled"].to_numpy(np.float64), count, positive)
    held = held.assign(term=[[place[w] for w in c] for c in counts], times=[list(c.values()) for c in counts])
    return LabelledIndex.build(place, idf, held[held["term"].map(len) > 0], positive / count)


def score(documents: DataFrame, index: LabelledIndex | None, text: str = "text", neighbours: int = 25) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) to every document.

    A text without any known term, NULL and empty ones included, has no
    neighbours and gets the share of label 1 among labelled texts. Without an
    index every score is 0. Added columns replace columns of the same name.
    """
    packed = documents.select(carried(documents, "score", "evidence"), F.col(text).alias("text"))
    if index is None:
        return packed.select("row.*", F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("evidence"))
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def vote(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        different, known = texts.unique(), {}
        for start in range(0, len(different), TOGETHER):
            some = different[start : start + TOGETHER]
            known |= zip(some, shared.value.score(some, neighbours), strict=True)
        return pd.DataFrame([known[value] for value in texts], columns=["score", "evidence"])

    return packed.withColumn("found", vote("text")).select("row.*", "found.score", "found.evidence")
