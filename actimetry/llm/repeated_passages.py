"""Removing long byte strings that occur more than once anywhere in a corpus.

Equal strings of ``length`` bytes contain the same anchor: the least hash among
the short runs of bytes inside them. So every such string belongs to one
anchor, and neighbours with the same anchor form a *piece* of text.

1. Pieces are counted by their hash. All strings of a piece that occurs twice
   are repeated, which settles copied text without reading it again.
2. Different pieces around equal anchors may still share some strings. They are
   dealt to tasks by anchor, and each task sorts the suffixes of its pieces
   (:mod:`.suffix_array`): strings that share ``length`` bytes with their
   neighbour are repeated.
3. A passage in very many documents gives an anchor more different pieces than
   one task should hold. These are cut into shorter ranges of strings, which
   have more bytes in common, and start again from step 1 with all common bytes as
   their anchor. At the latest when each range is one string, nothing is left to
   compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.suffix_array import rolling_hashes, same_as_previous
from actimetry.llm.text import carried, stored

#: Bytes whose hash can be an anchor.
RUN = 40
#: Text hashed at once; positions in it have to fit into POSITION bits.
SLICE, POSITION = 1 << 17, 20
#: Different pieces around one anchor that one task compares, and pieces it sorts at a time.
CROWD, BUCKET = 256, 2_000
#: Strings in a range when crowded pieces are cut again and again.
RANGES = (48, 6, 1)
#: Two hashes of its key and text name a document.
NAME = ["doc", "twin"]
PIECE = "doc long, twin int, first int, last int, anchor int, core long, hull long"


def _slices(batch: pd.DataFrame, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, offset, bytes) of all texts long enough, a slice at a time; cut texts overlap by a string less one byte."""
    parts, size = [], 0
    for row, text in enumerate(batch["text"]):
        for offset in range(0, len(text) - length + 1, SLICE):
            parts.append((row, offset, text[offset : offset + SLICE + length - 1]))
            size += len(parts[-1][2])
            if size >= SLICE:
                yield parts
                parts, size = [], 0
    if parts:
        yield parts


def _least_positions(hashes: np.ndarray, count: int) -> np.ndarray:
    """Where the least of ``count`` hashes in a row is, the first of equals, for every row."""
    low = np.uint64((1 << POSITION) - 1)
    least, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= count:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = count - width
    return (np.minimum(least[: len(least) - rest], least[rest:]) & low).astype(np.int64)


def _pieces(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """All strings of each text as pieces: first and last start, anchor, hash of the anchor and of the piece."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for parts in _slices(batch, length):
                joined = b"".join(part for _, _, part in parts)
                ends = np.cumsum([len(part) for _, _, part in parts])
                begins = np.concatenate(([0], ends[:-1]))
                hashes = rolling_hashes(np.frombuffer(joined, np.uint8), RUN)
                anchors = _least_positions(hashes, length - RUN + 1)
                whole = np.ones(len(anchors) + length, bool)
                for end in ends:
                    whole[end - length + 1 : end] = False
                starts = np.flatnonzero(whole[: len(anchors)])
                anchor = anchors[starts]
                new = np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1))
                first, last = starts[new], starts[np.append(new[1:], True)]
                part = np.searchsorted(begins, first, "right") - 1
                shift = np.array([offset for _, offset, _ in parts]) - begins
                row = np.array([row for row, _, _ in parts])[part]
                spans = zip(first.tolist(), (last + length).tolist(), strict=True)
                hulls = [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans]
                yield pd.DataFrame(
                    {
                        "doc": batch["doc"].to_numpy()[row],
                        "twin": batch["twin"].to_numpy()[row],
                        "first": first + shift[part],
                        "last": last + shift[part],
                        "anchor": anchor[new] + shift[part],
                        "core": hashes[anchor[new]].view(np.int64),
                        "hull": np.array(hulls, np.uint64).view(np.int64),
                    }
                )

    return cut


def _shared_strings(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Ranges of strings, in pieces seen once, that another of the given pieces holds too."""

    def compare(pieces: pd.DataFrame) -> pd.DataFrame:
        sizes = np.array([len(t) for t in pieces["text"]])
        begins = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(pieces["text"]), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        whole = np.arange(len(text)) - begins[piece] <= sizes[piece] - length
        order, same = same_as_previous(text, length, whole)
        repeated = np.zeros(len(text) + 1, bool)
        repeated[order[same | np.append(same[1:], False)]] = True
        repeated[:-1] &= (pieces["copies"].to_numpy() == 1)[piece]
        starts = np.flatnonzero(repeated)
        new = np.append(True, np.diff(starts) != 1)[: len(starts)]
        new |= np.isin(starts, begins)
        first, last = starts[new], starts[np.append(new[1:], True)[: len(starts)]]
        of = piece[first]
        shift = pieces["first"].to_numpy()[of] - begins[of]
        named = pieces[NAME].iloc[of].reset_index(drop=True)
        return named.assign(first=first + shift, last=last + shift)

    return compare


def _cut_ranges(length: int, strings: int) -> Column:
    """Each piece as pieces of at most ``strings`` strings, in ranges counted from the anchor backwards."""

    def bytes_from(start: Column, size: Column) -> Column:
        return F.substring("text", start - F.col("first") + 1, size)

    def piece(number: Column) -> Column:
        nearest = F.col("anchor") - number * strings
        first, last = F.greatest("first", nearest - strings + 1), F.least("last", nearest)
        text = bytes_from(first, last - first + length)
        core = bytes_from(nearest, F.lit(length - strings + 1))
        values = {"first": first, "last": last, "core": F.xxhash64(core), "hull": F.xxhash64(text), "text": text}
        return F.struct(*NAME, "anchor", "copies", *[v.alias(k) for k, v in values.items()])

    numbers = F.sequence(*[F.floor((F.col("anchor") - F.col(end)) / strings).cast("int") for end in ("last", "first")])
    return F.inline(F.transform(numbers, piece))


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Ranges ``first`` to ``last`` of starts in a document at which strings of ``length`` bytes begin that occur elsewhere.

    ``texts`` has ``doc`` and ``twin``, which together name a document, and ``text`` (binary).
    """
    ranges = [*NAME, "first", "last"]
    # Not stored: cutting texts again costs less than keeping all pieces on disk.
    pieces = texts.mapInPandas(_pieces(length), PIECE).withColumn("copies", F.lit(1))
    found = []
    for strings in (*RANGES, None):
        rest = [F.first(c).alias(c) for c in pieces.columns if c not in ("core", "hull", "copies")]
        kinds = stored(pieces.groupBy("core", "hull").agg(F.sum("copies").alias("copies"), *rest))
        known = kinds.where("copies > 1").select("core", "hull")
        found.append(pieces.where("copies = 1").join(known, ["core", "hull"], "left_semi").select(ranges))
        groups = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
        groups = stored(groups.where("kinds > 1 and fewest = 1").select("core", "kinds"))
        unlike = kinds.join(groups, "core")
        if "text" not in unlike.columns:
            piece = F.substring("text", F.col("first") + 1, F.col("last") - F.col("first") + length)
            unlike = unlike.join(texts, NAME).withColumn("text", piece)
        calm, crowded = (groups.where(f"kinds {sign} {CROWD}").agg(F.sum("kinds")).first()[0] for sign in ("<=", ">"))
        if calm:
            bucket = F.pmod("core", F.lit(-(-calm // BUCKET))).alias("bucket")
            few = unlike.where(F.col("kinds") <= CROWD).select(bucket, *ranges, "copies", "text")
            shared = few.groupBy("bucket").applyInPandas(_shared_strings(length), "doc long, twin int, first int, last int")
            found.append(stored(shared))
        if not crowded:
            break
        pieces = stored(unlike.where(F.col("kinds") > CROWD).select(_cut_ranges(length, strings)))
    return reduce(DataFrame.union, found)


def _without(length: int) -> Callable[[Iterator[tuple[pd.Series, pd.Series]]], Iterator[pd.DataFrame]]:
    def cut(text: bytes, ranges: np.ndarray | None) -> tuple[bytes, list[int], list[int]]:
        if ranges is None:
            return text, [], []
        ranges = np.sort(ranges)
        first, stop = ranges >> 32, np.maximum.accumulate((ranges & 0xFFFFFFFF) + length)
        new = np.append(True, first[1:] > stop[:-1])
        starts, stops = first[new].tolist(), stop[np.append(new[1:], True)].tolist()
        return b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)], strict=True)), starts, stops

    def cut_all(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = [cut(*row) for row in zip(texts, ranges, strict=True)]
            yield pd.DataFrame(rows, columns=["kept", "starts", "stops"])

    return cut_all


def remove_repeats(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``kept`` (binary: the text without repeats) and ``removed`` (array of ``start`` and ``stop``, in bytes).

    Every byte goes that a string of ``length`` UTF-8 bytes covers which also starts
    anywhere else, in the same text or another, overlaps included; no copy
    stays. Strings are judged on the texts as given. A NULL text counts as
    empty, and texts shorter than ``length`` are kept. Repeated rows are copies
    of each other, so long ones are emptied. Added columns replace columns of the same
    name. ``length`` is at least 64.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    name = [F.xxhash64(key, text).alias("doc"), F.hash(text, key).alias("twin")]
    rows = documents.select(*name, content.alias("text"), carried(documents, "kept", "removed"))
    found = repeated_strings(rows.drop("row").where(F.octet_length("text") >= length), length)
    packed = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
    ranges = found.groupBy(*NAME).agg(F.collect_list(packed).alias("ranges"))
    cut = F.pandas_udf(_without(length), "kept binary, starts array<long>, stops array<long>")
    result = rows.join(ranges, NAME, "left").select("row", cut("text", "ranges").alias("cut"))
    spans = F.arrays_zip(F.col("cut.starts").alias("start"), F.col("cut.stops").alias("stop"))
    return result.select("row.*", "cut.kept", spans.alias("removed"))
