"""Finding benchmark passages inside documents, small edits included.

A segment of an item may start at any of its characters. A stretch of a document
that turns into a segment of ``n`` characters with ``k`` edits shares at least
``n + 1 - q - q * k`` runs of ``q`` characters with it (each edit spoils at most
``q`` of them), and all of these lie on neighbouring diagonals: their place in
the document minus their place in the item changes by at most ``k``. So shared
runs are counted in bands of diagonals that overlap by more than ``k``. Bands
with enough of them are aligned with the segments inside the band, which
decides. Moving a segment by one place changes its fewest edits by at most one,
so segments whose outcome is sure are passed over.

The index of the benchmark travels to the documents in blocks of bounded size;
documents are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import stored

#: Characters in a shared run: one byte each fills a 64-bit number.
Q = 8
#: Characters of a segment.
SEGMENT = 120
#: Characters of the benchmark that travel at once; the index takes about 30 bytes for each.
BLOCK_CHARS = 4_000_000
#: Characters of a document that are searched at once.
PIECE = 1 << 20
FILTER_BITS = 20
SPANS = "array<struct<item_id:long,begin:int,end:int,edits:int>>"


def _characters(text: str) -> np.ndarray:
    """The code points of ``text`` in lower case with white space as blanks, place by place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    characters = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    # Unsigned numbers wrap: only tab to carriage return lie below 5.
    return np.where(characters - np.uint32(9) < 5, np.uint32(32), characters)


def _runs(characters: np.ndarray) -> np.ndarray:
    """Every run of ``Q`` characters as a number. Rare characters may share one of 256 codes; aligning tells them apart."""
    codes = (characters ^ (characters >> 8) * np.uint32(167)).astype(np.uint8)
    if len(codes) < Q:
        return np.zeros(0, dtype=np.uint64)
    return np.ndarray((len(codes) - Q + 1,), dtype="<u8", buffer=codes, strides=(1,)).copy()


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _best_end(segment: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Where in ``region`` the segment ends with the fewest edits, and how many; it may begin anywhere.

    Myers' algorithm: a column of the table of edits is two numbers, whose bits
    say where it rises and where it falls by one.
    """
    places: dict[int, int] = {}
    for place, character in enumerate(segment.tolist()):
        places[character] = places.get(character, 0) | 1 << place
    every, last = (1 << len(segment)) - 1, 1 << len(segment) - 1
    rises, falls, edits = every, 0, len(segment)
    best = 0, edits
    for end, character in enumerate(region.tolist(), 1):
        equal = places.get(character, 0)
        level = (((equal & rises) + rises) ^ rises) | equal | falls
        more, fewer = falls | every & ~(level | rises), level & rises
        edits += (more & last > 0) - (fewer & last > 0)
        more <<= 1
        rises, falls = every & (fewer << 1 | ~(level | more)), every & level & more
        if edits < best[1]:
            best = end, edits
    return best


def aligned(segment: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The stretch of ``region`` (begin, end, edits) that turns into ``segment`` with the fewest edits, ``most`` at most."""
    equal = region.tobytes().find(segment.tobytes())
    if equal >= 0 and equal % region.itemsize == 0:
        return equal // region.itemsize, equal // region.itemsize + len(segment), 0
    end, edits = _best_end(segment, region)
    if edits > most:
        return None
    # Read backwards from its end, the stretch ends where it begins.
    back = _best_end(segment[::-1], region[:end][::-1])
    return end - back[0], end, edits


@dataclass(frozen=True)
class PassageIndex:
    """Shared-run index of a block of benchmark items."""

    ids: list[int]
    items: list[np.ndarray]
    rate: float
    seen: np.ndarray
    runs: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    least: np.ndarray
    least_of_all: int
    longest: int

    @staticmethod
    def build(ids: list[int], texts: list[str], rate: float) -> PassageIndex:
        items = [_characters(t) for t in texts]
        runs = [_runs(x) for x in items]
        every = np.concatenate([*runs, np.zeros(0, dtype=np.uint64)])
        item = np.repeat(np.arange(len(items), dtype=np.int32), [len(r) for r in runs])
        place = np.concatenate([*(np.arange(len(r), dtype=np.int32) for r in runs), np.zeros(0, dtype=np.int32)])
        order = np.argsort(every, kind="stable")
        known, first = np.unique(every[order], return_index=True)
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[_slot(known)] = True
        # An item holds a segment only if its band holds the segment's runs.
        least = np.array([_shared(min(len(x), SEGMENT), rate) for x in items], dtype=np.int64)
        return PassageIndex(ids, items, rate, seen, known, np.append(first, len(every)), item[order], place[order], least, int(least.min()), max(map(len, items)))

    def find(self, texts: Sequence[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, the stretches (item, begin, end, edits) that hold a segment of an item; overlapping ones as one."""
        results: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        group, size = [], 0
        for number, text in enumerate(texts):
            group.append(number)
            size += len(text)
            if size >= PIECE or number == len(texts) - 1:
                for at, item, *span in self._in_stream([texts[n] for n in group]):
                    results[group[at]].append((self.ids[item], *span))
                group, size = [], 0
        return results

    def _in_stream(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Merged stretches (text, item, begin, end, edits), searching the texts as one, with a gap after each."""
        gap = np.zeros(Q, dtype=np.uint32)
        stream = np.concatenate([part for text in texts for part in (_characters(text), gap)])
        ends = np.cumsum([len(text) + Q for text in texts]) - Q
        begins = np.concatenate(([0], ends[:-1] + Q))
        found = set()
        # Pieces overlap by more than the longest item.
        for start in range(0, len(stream), PIECE):
            for item, low, high, places in self._bands(stream[start : start + PIECE + 2 * self.longest]):
                low, high = start + low, start + high
                # The texts that hold the shared runs.
                texts_from = np.searchsorted(ends, low + places[0])
                for text in range(texts_from, np.searchsorted(begins, high + places[-1] + Q)):
                    begin = int(begins[text])
                    for left, right, edits in self._stretches(item, low - begin, high - begin, places, stream[begin : ends[text]]):
                        found.add((text, item, left, right, edits))
        chain: list[tuple[int, int, int, int, int]] = []
        reach = 0
        for match in sorted(found):
            if chain and (match[:2] != chain[0][:2] or match[2] > reach):
                yield _joined(chain)
                chain = []
            reach = max(reach, match[3]) if chain else match[3]
            chain.append(match)
        if chain:
            yield _joined(chain)

    def _stretches(self, item: int, low: int, high: int, places: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Stretches (begin, end, edits) of ``text`` on the diagonals ``low`` to ``high`` that hold a segment of the item.

        ``places`` are those of the shared runs in the item. Together the
        stretches cover what all segments of the item would.
        """
        whole = self.items[item]
        length = min(len(whole), SEGMENT)
        most, least = int(length * self.rate), _shared(length, self.rate)
        if len(text) < length - most or len(places) < least:
            return
        # So many neighbouring runs lie in every segment that starts from ``earliest`` to ``latest``.
        head, tail = places[: len(places) - least + 1], places[least - 1 :]
        close = tail - head <= length - Q
        earliest = np.maximum(tail[close] - (length - Q), 0)
        latest = np.minimum(head[close], len(whole) - length)
        first = 0
        while (row := np.searchsorted(latest, first)) < len(latest):
            first = max(first, int(earliest[row]))
            left = max(0, first + low)
            begin, end, edits = aligned(whole[first : first + length], text[left : max(left, first + high + length)], length)
            if not edits:
                # A verbatim passage is followed to its end.
                after = whole[first + length :]
                ahead = text[left + end : left + end + len(after)]
                same = int(np.argmin(np.append(after[: len(ahead)] == ahead, False)))
                first, end = first + same, end + same
            if edits <= most:
                yield left + begin, left + end, edits
            # Before the next start, all segments match, or none does, and none without edits is passed over.
            step = edits - most if edits > most else min(edits or most, most - edits)
            sure = edits <= most and first < len(whole) - length
            first = min(first + max(1, step), len(whole) - length) if sure else first + max(1, step)

    def _bands(self, piece: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Bands of diagonals (item, low, high, places of the runs in the item) that share enough runs to hold a segment."""
        runs = _runs(piece)
        at = np.flatnonzero(self.seen[_slot(runs)])
        known = np.minimum(np.searchsorted(self.runs, runs[at]), len(self.runs) - 1)
        same = self.runs[known] == runs[at]
        at, known = at[same], known[same]
        if len(at) < self.least_of_all:
            return
        times = self.first[known + 1] - self.first[known]
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place, at = self.item[entry], self.place[entry], np.repeat(at, times)

        width = max(16, int(SEGMENT * self.rate) + 1)
        diagonal = at - place + self.longest
        # The first cell of an item stays empty, so that every cell has a lower neighbour.
        bands = (len(piece) + self.longest) // width + 3
        cell = item.astype(np.int64) * bands + diagonal // width + 1
        # A band is two cells wide and starts at every cell. Counting cells that share a slot together
        # never counts too few, and rules out nearly all.
        slots = 1 << max(10, (4 * len(cell)).bit_length())
        slot = cell & (slots - 1)
        counts = np.bincount(slot, minlength=slots)
        full = counts + np.roll(counts, -1) >= self.least_of_all
        busy = (full | np.roll(full, 1))[slot]
        if not busy.any():
            return
        order = np.argsort(cell[busy])
        cell, place = cell[busy][order], place[busy][order]
        cells, counts = np.unique(cell, return_counts=True)
        starts, where = np.unique(np.concatenate([cells, cells - 1]), return_inverse=True)
        full = starts[np.bincount(where, weights=np.tile(counts, 2)) >= self.least[starts // bands]]
        own = np.searchsorted(cell, np.stack([full, full + 2])).T
        for number, band, (first, last) in zip(full // bands, full % bands - 1, own, strict=True):
            low, high = band * width - self.longest, (band + 2) * width - self.longest
            # A run of the item counts once, however often the document repeats it.
            yield int(number), int(low), int(high), np.unique(place[first:last])


def _joined(chain: list[tuple[int, int, int, int, int]]) -> tuple[int, int, int, int, int]:
    """One stretch for overlapping ones of a text and item.

    Segments that the passage holds only in part reach beyond its ends, at
    about one edit for each character there: such ends don't count.
    """
    begin = min(chain, key=lambda match: match[4] + match[2] / 3)[2]
    end = max(begin, min(chain, key=lambda match: match[4] - match[3] / 3)[3])
    inside: list[tuple[int, int, int, int, int]] = []
    for match in chain:
        if match[2] < begin or match[3] > end:
            continue
        # Of two stretches, one inside the other, the one with more edits says nothing new.
        while inside and match[2] == inside[-1][2] and match[3] >= inside[-1][3] and match[4] <= inside[-1][4]:
            inside.pop()
        if not inside or match[3] > inside[-1][3] or match[4] < inside[-1][4]:
            inside.append(match)
    return *chain[0][:2], begin, end, max((match[4] for match in inside), default=min(match[4] for match in chain))


def _shared(length: int, rate: float) -> int:
    """Runs that a stretch within the edit budget shares with a segment of ``length`` characters at least."""
    return max(1, length + 1 - Q - Q * int(length * rate))


def _blocks(benchmark: DataFrame, item: str, text: str, rate: float) -> Iterator[PassageIndex]:
    """The items of the benchmark in blocks of at most ``BLOCK_CHARS`` characters (a longer item is a block)."""
    ids, texts, size = [], [], 0
    rows = benchmark.where(F.length(text) >= Q).select(F.col(item).cast("long"), text)
    for number, value in rows.toLocalIterator():
        if texts and size + len(value) > BLOCK_CHARS:
            yield PassageIndex.build(ids, texts, rate)
            ids, texts, size = [], [], 0
        ids.append(number)
        texts.append(value)
        size += len(value)
    if texts:
        yield PassageIndex.build(ids, texts, rate)


def _spans(documents: DataFrame, text: str, index: PassageIndex) -> Column:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        found = shared.value
        names = ("item_id", "begin", "end", "edits")
        spans = found.find([t or "" for t in texts])
        return pd.Series([[dict(zip(names, x, strict=True)) for x in of_text] for of_text in spans], dtype=object)

    return find(F.col(text))


def find_passages(
    documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Where documents hold benchmark passages: key, item_id, begin, end (characters of the text) and edits.

    Every stretch that holds a segment of an item with at most ``edit_rate``
    edits for each character is found, wherever in the item the segment starts;
    case and the kind of white space don't count. Overlapping stretches are one,
    with the edits of the segment that needs most. One row for each item and stretch, none for clean documents. NULL
    and empty texts are clean, and so are all without a benchmark; items
    shorter than eight characters can't be told from chance and are left out.
    """
    rows = documents.select(key, text)
    found = None
    for index in _blocks(benchmark, item, "text", edit_rate):
        part = rows.select(F.col(key), F.inline(_spans(rows, text, index)))
        found = part if found is None else found.union(part)
    return found if found is not None else rows.select(key, F.inline(F.array().cast(SPANS)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents that hold no benchmark passage, as in :func:`find_passages`."""
    indexes = _blocks(benchmark, item, "text", edit_rate)
    for number, index in enumerate(indexes):
        # From the second block on, what is left is stored, so that a task holds one block.
        documents = (stored(documents) if number else documents).where(F.size(_spans(documents, text, index)) == 0)
    return documents
