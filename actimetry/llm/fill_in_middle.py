"""Cutting texts into prefix, middle and suffix, and putting them in an order that trains filling gaps.

A text is cut between units, such as lines. Its UTF-8 bytes are viewed as
64-bit words. Arithmetic on whole words marks the bytes that end a unit, and the
marks of each word are counted. To find the end of unit *k*, the running counts
are searched for its word, and a multiplication that sums the marks up to each
byte finds the place inside the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import carried

MARKERS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
UNITS = ("line", "character")

LOW, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
REST, ONE, SEVEN = ~HIGH, np.uint64(1), np.uint64(7)
NEWLINE = LOW * np.uint64(ord("\n"))


class UnitEnds:
    """Where the units of a text end: lines with their line break, or characters."""

    def __init__(self, text: bytes, unit: str) -> None:
        self.size = len(text)
        words = np.frombuffer(text + b"\0" * (-len(text) % 8), "<u8")
        if unit == "line":
            other = words ^ NEWLINE  # a byte is 0 where the text has a line break
            marks = ~(((other & REST) + REST) | other) & HIGH
        else:
            # A character starts where the two highest bits aren't 10, and ends one byte before the next start.
            marks = (~words | (words << ONE)) & HIGH
            marks = (marks >> np.uint64(8)) | (np.append(marks[1:], HIGH) << np.uint64(56))[: len(marks)]
            if self.size % 8:  # the zeros behind the text are no characters
                marks[-1] &= (ONE << np.uint64(8 * (self.size % 8))) - ONE
        self.marks, self.running = marks, np.cumsum(np.bitwise_count(marks), dtype=np.int64)
        marked = int(self.running[-1]) if len(marks) else 0
        self.count = marked + (unit == "line" and self.size > 0 and not text.endswith(b"\n"))

    def end(self, k: int) -> int:
        """Bytes up to the end of the first ``k`` units."""
        if k == 0:
            return 0
        if k >= self.count:
            return self.size
        word = int(np.searchsorted(self.running, k))
        rank = np.uint64(k - (int(self.running[word - 1]) if word else 0))
        upto = (self.marks[word : word + 1] >> SEVEN) * LOW  # in each byte the marks up to it
        reached = ((upto | HIGH) - rank * LOW) & HIGH
        return 8 * word + 9 - int(np.bitwise_count(reached)[0])


def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series, unit: str) -> pd.DataFrame:
    def cut(text: bytes, a: int, b: int) -> tuple[int, int, int]:
        ends = UnitEnds(text, unit)
        low, high = sorted((a % (ends.count + 1), b % (ends.count + 1)))
        return ends.count, ends.end(low), ends.end(high)

    return pd.DataFrame([cut(*row) for row in zip(texts, first, second, strict=True)], columns=["n", "a", "b"])


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def transform(
    documents: DataFrame,
    unit: str = "line",
    rate: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Adds ``units``, ``form``, ``output`` and the texts ``prefix``, ``middle`` and ``suffix``.

    ``rate`` per cent of the texts are cut, at two places drawn from the key,
    which may coincide or lie at an end. ``suffix_first`` per cent of these get the form
    ``spm`` (suffix, prefix, middle), the others ``psm``. A marker precedes each
    part. Texts that are empty or hold a marker are never cut; their form is
    ``plain``, their output the text, and their parts are NULL. NULL texts count as empty;
    a NULL key draws as an empty one. Equal keys draw the same numbers. Added columns
    replace columns of the same name.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {', '.join(UNITS)}")
    first, second, whether, order = _draws(F.col(key), seed)

    @F.pandas_udf("n long, a int, b int")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _cuts(*batch, unit)

    content = F.coalesce(F.col(text), F.lit(""))
    added = ["units", "form", "output", *MARKERS]
    rows = documents.select(
        carried(documents, *added),
        content.alias("text"),
        cuts(content.cast("binary"), first, second).alias("cut"),
        (whether % 100 < rate).alias("chosen"),
        (order % 100 < suffix_first).alias("suffix_first"),
    )
    marked = F.lit(False)
    for marker in MARKERS.values():
        marked |= F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | ~F.col("chosen"), "plain").when(F.col("suffix_first"), "spm")
    raw, a, b = F.col("text").cast("binary"), F.col("cut.a"), F.col("cut.b")
    ends = {"prefix": (F.lit(0), a), "middle": (a, b), "suffix": (b, F.octet_length("text"))}
    parts = {name: F.substring(raw, low + 1, high - low).cast("string") for name, (low, high) in ends.items()}
    cut = rows.withColumn("form", form.otherwise("psm")).select(
        "row", "text", "form", F.col("cut.n").alias("units"),
        *[F.when(F.col("form") != "plain", part).alias(name) for name, part in parts.items()],
    )

    def arranged(*names: str) -> Column:
        return F.concat(*[c for name in names for c in (F.lit(MARKERS[name]), F.col(name))])

    output = F.when(F.col("form") == "plain", F.col("text")).when(
        F.col("form") == "spm", arranged("suffix", "prefix", "middle")
    ).otherwise(arranged("prefix", "suffix", "middle"))
    return cut.select("row.*", "units", "form", output.alias("output"), *MARKERS)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`transform` turned into ``output``."""
    def text(*names: str) -> Column:
        # The form's parts in their order, put back as prefix, middle and suffix: one search for each text.
        pattern = "".join(f"{MARKERS[name]}(.*)" for name in names)
        return F.regexp_replace(output, f"(?s)^{pattern}$", "".join(f"${names.index(name) + 1}" for name in ("prefix", "middle", "suffix")))

    return F.when(form == "plain", output).when(form == "spm", text("suffix", "prefix", "middle")).otherwise(
        text("prefix", "suffix", "middle")
    )
