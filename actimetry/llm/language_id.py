"""Language identification by prediction by partial matching.

For each language a tree of byte contexts says how often each byte followed
the last few bytes in texts of that language. A byte is coded in its longest
known context; one that never followed there pays for an escape and is coded
in the next shorter context, down to a uniform code over all bytes. The
language whose statistics give a text the shortest code wins.

The statistics stay as they are while texts are scored, so the code length of a
byte depends only on the context and the byte. The trees of all languages
are laid out as one table of contexts; a whole batch of texts is walked and
coded with a few array look-ups for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import carried

UNDETERMINED = "und"
BYTES = 256
#: ASCII letters in lower case, every other ASCII character as a blank; other bytes stay.
LETTERS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 if b < 128 else b for b in range(BYTES)
)
#: Positions coded at once, and texts prepared at once.
SLICE, TEXTS = 1 << 20, 500


def _letters(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(LETTERS)


@dataclass(frozen=True)
class LanguageModel:
    """Context trees of several languages.

    ``symbol`` numbers the bytes. ``step[context, symbol]`` is the longest known
    context after that byte, ``bits[language, context, symbol]`` the byte's code
    length; both are flat, with ``context * symbols + symbol`` as index.
    """

    languages: tuple[str, ...]
    order: int
    symbol: np.ndarray
    symbols: int
    step: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Bits of each text (rows) under each language (columns)."""
        gap = b" " * self.order
        stream = np.frombuffer(gap + gap.join(texts), dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ends = np.cumsum(sizes + self.order)
        starts = ends - sizes
        total = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(stream), SLICE):
            last = min(first + SLICE, len(stream))
            lead = max(0, first - self.order)
            symbols = self.symbol[stream[lead:last]]
            context = np.zeros(len(symbols), dtype=np.int32)
            for _ in range(self.order):
                context[1:] = self.step[context[:-1] * self.symbols + symbols[:-1]]
                context[0] = 0
            at = (context * self.symbols + symbols)[first - lead :]
            some = np.flatnonzero((ends > first) & (starts < last) & (sizes > 0))
            if not len(some):
                continue
            # Each text's part of the slice, and the blanks up to the next text.
            cuts = np.empty(2 * len(some), dtype=np.int64)
            cuts[0::2] = np.maximum(starts[some], first) - first
            cuts[1::2] = np.minimum(ends[some], last) - first
            cuts = cuts[:-1] if cuts[-1] == len(at) else cuts
            for language, bits in enumerate(self.bits):
                total[some, language] += np.add.reduceat(bits[at], cuts, dtype=np.float64)[0::2]
        return total


def _counts(order: int):
    """Counts of all windows of ``order + 1`` bytes by language, summed within each batch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                gap = b" " * order
                stream = np.frombuffer(gap + gap.join(map(_letters, texts)), dtype=np.uint8).astype(np.int64)
                windows = np.zeros(max(0, len(stream) - order), dtype=np.int64)
                for k in range(order + 1):
                    windows = (windows << 8) | stream[k : k + len(windows)]
                found, times = np.unique(windows, return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": found, "times": times})

    return count


def _build(counts: pd.DataFrame, order: int, least_seen: int) -> LanguageModel:
    """The context trees for ``counts`` (lang, gram, times)."""
    languages = tuple(sorted(counts["lang"].unique()))
    gram, times = counts["gram"].to_numpy(np.int64), counts["times"].to_numpy(np.float64)
    language = np.searchsorted(np.array(languages), counts["lang"].to_numpy(str))
    seen = np.unique(gram & 255)
    # The last number stands for every byte that was never seen.
    symbol = np.full(BYTES, len(seen), dtype=np.int32)
    symbol[seen] = np.arange(len(seen))
    symbols = len(seen) + 1

    before, after = gram >> 8, symbol[gram & 255]
    keys, known = [np.zeros(1, dtype=np.int64)], 1
    first = [0]
    for length in range(1, order + 1):
        found, where = np.unique(before & ((1 << 8 * length) - 1), return_inverse=True)
        often = np.bincount(where, weights=times) >= least_seen
        # A context is kept only if the one without its last byte is, so that it can be reached.
        reached = np.isin(found >> 8, keys[-1]) if length > 1 else np.ones(len(found), dtype=bool)
        keys.append(found[often & reached])
        first.append(known)
        known += len(keys[-1])

    step = np.zeros((known, symbols), dtype=np.int32)
    chance = np.empty((len(languages), known, symbols))
    for length in range(order + 1):
        own = slice(first[length], first[length] + len(keys[length]))
        shorter = None
        if length:
            suffix = keys[length] & ((1 << 8 * (length - 1)) - 1)
            shorter = first[length - 1] + np.searchsorted(keys[length - 1], suffix)
            step[own] = step[shorter]
        if length < order:
            longer = keys[length + 1]
            step[first[length] + np.searchsorted(keys[length], longer >> 8), symbol[longer & 255]] = first[length + 1] + np.arange(len(longer))
        ends = before & ((1 << 8 * length) - 1)
        place = np.minimum(np.searchsorted(keys[length], ends), len(keys[length]) - 1)
        inside = keys[length][place] == ends
        for number in range(len(languages)):
            mine = inside & (language == number)
            follows = np.bincount(
                place[mine] * symbols + after[mine], weights=times[mine], minlength=len(keys[length]) * symbols
            ).reshape(-1, symbols)
            all_seen, kinds = follows.sum(axis=1, keepdims=True), (follows > 0).sum(axis=1, keepdims=True)
            below = chance[number, shorter] if length else np.full((1, symbols), 1 / BYTES)
            escape = np.where(all_seen > 0, kinds / np.maximum(all_seen + kinds, 1), 1.0)
            chance[number, own] = np.where(follows > 0, follows / np.maximum(all_seen + kinds, 1), escape * below)
    bits = -np.log2(chance).reshape(len(languages), -1).astype(np.float32)
    return LanguageModel(languages, order, symbol, symbols, step.ravel(), bits)


def fit(
    documents: DataFrame,
    key: str = "doc_id",
    texts: int = 2000,
    order: int = 3,
    least_seen: int = 8,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel | None:
    """Context trees of up to ``order`` bytes from about ``texts`` labelled texts of each language.

    The sample is drawn by a hash of ``key`` and the text, so it is the same in
    every run. Rows without text or language teach nothing; without any others
    there is no model. Contexts seen fewer than ``least_seen`` times are left out.
    """
    labelled = documents.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.lit("sample"), F.col(key), F.col(text)).alias("hash")
    ).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    totals = documents.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).groupBy(F.col(lang).alias("of")).count()
    share = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    sample = labelled.join(F.broadcast(totals), F.col("lang") == F.col("of")).where(share * F.col("count") < texts)
    counts = (
        sample.select("lang", "text")
        .mapInPandas(_counts(order), "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    return _build(counts, order, least_seen) if len(counts) else None


def predict(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the winner's share of all languages' likelihoods) to every document.

    Texts that are NULL or have no letter are ``und`` with score 0, and so is
    every text without a model. Ties go to the language that comes first.
    Added columns replace columns of the same name.
    """
    packed = documents.select(carried(documents, "lang_pred", "score"), F.col(text).alias("text"))
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return packed.select("row.*", F.inline(F.array(undetermined)))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        parts = (texts.iloc[first : first + TEXTS] for first in range(0, max(len(texts), 1), TEXTS))
        bits = np.concatenate([found.code_lengths([_letters(x) if x else b"" for x in part]) for part in parts])
        best = bits.argmin(axis=1)
        likelihood = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        return pd.DataFrame(
            {"lang_pred": np.array(found.languages, dtype=object)[best], "score": 1 / likelihood.sum(axis=1)}
        )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Else a filter on the language codes every text a second time, in Python workers of its own.
    once = closest.asNondeterministic()
    return packed.withColumn("found", once(F.when(has_letter, F.col("text")))).select(
        "row.*",
        F.when(has_letter, F.col("found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, F.col("found.score")).otherwise(0.0).alias("score"),
    )
