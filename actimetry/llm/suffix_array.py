"""Suffix arrays of byte strings in two stages, held in NumPy arrays.

A suffix is either smaller or larger than its successor, the suffix that starts
one byte later. Only the smaller ones are sorted directly. A scan over the
buckets of first bytes then places the larger ones, as each follows its
successor: what precedes the suffixes of a bucket, in their order, is appended
to the buckets of the preceding bytes.

Order counts up to a given depth. Stretches as long as an eighth of it are first
compared by 64-bit hash, so long equal prefixes cost a few steps.
"""

from __future__ import annotations

import numpy as np

WORD, BLOCKS = 8, 8
BASE, MIX = 0x100000001B3, np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every position that has so many."""
    power = text.astype(np.uint64) + np.uint64(1)
    total, done, step = None, 0, 1
    while True:
        if width & step:
            ahead = power[done:]
            total = ahead if total is None else total[: len(ahead)] * np.uint64(pow(BASE, step, 1 << 64)) + ahead
            done += step
        if done == width:
            break
        power = power[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + power[step:]
        step *= 2
    total = total[: len(text) - width + 1]
    total = (total ^ (total >> np.uint64(32))) * MIX
    return total ^ (total >> np.uint64(29))


class _Reader:
    """Looks up hashes and words at many positions of a text, which goes on with zeros behind its end."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.width = max(depth // BLOCKS, 1)
        self.blocks = [*range(0, depth - self.width, self.width), depth - self.width]
        padded = np.concatenate((text, np.zeros(depth + self.width + WORD, np.uint8)))
        self.hashes = rolling_hashes(padded, self.width)
        self._words = np.ndarray(len(padded) - WORD + 1, ">u8", padded, 0, (1,))

    def words(self, at: np.ndarray) -> np.ndarray:
        return self._words[at].astype(np.uint64)


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last never is."""
    after = np.append(text[1:].astype(np.int16), -1)
    ends = np.flatnonzero(text != after)  # the end of a run of equal bytes decides for all of it
    return np.repeat((text < after)[ends], np.diff(ends, prepend=-1))


def _differing(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Rows of the groups that hold more than one value; ``begins`` marks each group's first row."""
    changes = ~begins
    changes[1:] &= values[1:] != values[:-1]
    group = np.cumsum(begins) - 1
    differ = np.zeros(group[-1] + 1, bool)
    differ[group[changes]] = True
    return np.flatnonzero(differ[group])


def _split(starts: np.ndarray, head: np.ndarray, rows: np.ndarray, words: np.ndarray) -> None:
    """Sort the groups among ``rows`` by their ``words`` and mark where these change, in place."""
    chosen = _differing(words, head[rows])
    if not len(chosen):
        return
    rows, words, begins = rows[chosen], words[chosen], head[rows[chosen]]
    order = np.lexsort((words, np.cumsum(begins)))
    starts[rows], words = starts[rows[order]], words[order]
    begins[1:] |= words[1:] != words[:-1]
    head[rows] = begins


def sort_directly(reader: _Reader, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of what follows them, up to the reader's depth."""
    words = reader.words(starts)
    order = np.argsort(words)
    starts, words = starts[order], words[order]
    head = np.append(True, words[1:] != words[:-1])
    tied = np.arange(len(starts))
    for block in reader.blocks:
        tied = tied[~(head[tied] & np.append(head, True)[tied + 1])]
        if not len(tied):
            break
        rows = tied[_differing(reader.hashes[starts[tied] + block], head[tied])]
        for at in range(block, block + reader.width, WORD):
            rows = rows[~(head[rows] & np.append(head, True)[rows + 1])]
            if len(rows):
                _split(starts, head, rows, reader.words(starts[rows] + at))
    return starts


def suffix_array(text: np.ndarray, depth: int, reader: _Reader | None = None) -> np.ndarray:
    """The start of every suffix of ``text`` (bytes), ordered by at least the first ``depth`` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    direct = sort_directly(reader or _Reader(text, depth), np.flatnonzero(smaller_than_successor(text)))
    stops = np.cumsum(np.bincount(text[direct], minlength=256))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1]))  # its successor is the empty suffix, the least of all
    placed = []
    for byte, stop in enumerate(stops):
        fresh = np.concatenate([direct[:0], *larger[byte]])
        bucket = [fresh]
        while len(fresh):  # runs of the same byte lead back into the bucket
            before = fresh[fresh > 0] - 1
            fresh = before[text[before] == byte]
            bucket.append(fresh)
        found = np.concatenate([*bucket, direct[stops[byte - 1] if byte else 0 : stop]])
        placed.append(found)
        before = found[found > 0] - 1
        before = before[text[before] > byte]
        into = text[before]
        before, counts = before[np.argsort(into, kind="stable")], np.bincount(into, minlength=256)
        for target, part in enumerate(np.split(before, np.cumsum(counts)[:-1])):
            if len(part):
                larger[target].append(part)
    return np.concatenate(placed)


def same_as_previous(text: np.ndarray, depth: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` starts (booleans) in suffix order, and whether each shares ``depth`` bytes with the one before."""
    reader = _Reader(text, depth)
    order = suffix_array(text, depth, reader)
    order = order[wanted[order]]
    alike = np.arange(1, len(order))
    for block in reader.blocks:  # the common prefix grows block by block
        alike = alike[reader.hashes[order[alike] + block] == reader.hashes[order[alike - 1] + block]]
    shared = np.zeros(len(order), bool)
    shared[alike] = True
    return order, shared
