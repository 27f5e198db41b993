"""SimHash fingerprints of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 14


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits set in more than half of the hashes of a text's shingles, repeats included.

    A-Z count as lower case; words end at ASCII white space. A text shorter
    than a shingle is one shingle; one without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, ones, shingles = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64), len(words) - width + 1
    for first in range(0, shingles, BLOCK):
        last = min(first + BLOCK, shingles)
        spans = zip(starts[first:last].tolist(), ends[first + width - 1 : last + width - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > shingles).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(x, shingle_words) for x in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def hexadecimal(value: Column) -> Column:
    """A signed long as its 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
