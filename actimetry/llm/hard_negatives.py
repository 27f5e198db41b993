"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

A score is the inner product of two vectors of whole numbers. All anchors meet
all rows, in cells of bounded size, but most scores needn't be computed. Every
row stores its norm and its angles to a few reference directions. In a cell, rows
with alike angles form windows. By the triangle inequality for angles, the
angle between an anchor and any row of a window lies between the differences and the
sums of their angles to each reference. Cosines times norms bound the scores, with room
for rounding. Only windows whose bounds reach into the wanted range are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actimetry.llm.text import stored

#: Rows, and anchors, of one cell on average; rows of a window.
CELL, WINDOW = 50_000, 1_024
#: Labels whose mean vectors are the reference directions.
REFERENCES = 8
#: Room for rounding: in radians, and as a share of the product of two norms.
SLACK = 1e-6
ROW = "id long, label long, vector binary, norm double, angles binary"
FOUND = "anchor long, position int, other long, score double"


def _matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors of doubles as rows of a matrix; shorter ones end in zeros."""
    width = width if width is not None else max((len(v) for v in vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), np.float64).reshape(len(vectors), -1)


def _common_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices with zeros added to the narrower one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _with_angles(references: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, directions = _common_width(_matrix(batch["vector"]), references)
            norm = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ directions.T / np.maximum(norm, 1e-300)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1))
            yield batch.assign(norm=norm, angles=[row.tobytes() for row in angles])

    return add


def _scaled(scale: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def scale_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [np.floor(np.asarray(v, np.float64) * scale).tobytes() for v in batch["vector"]]
            yield batch.assign(vector=whole)

    return scale_all


def _reference_directions(rows: DataFrame) -> np.ndarray:
    """Directions of the mean vectors of the most frequent labels."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, vectors in batch.groupby("label")["vector"]:
                total = _matrix(vectors).sum(axis=0)
                yield pd.DataFrame({"label": label, "place": range(len(total)), "rows": len(vectors), "total": total})

    frequent = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(REFERENCES).select("label")
    parts = rows.join(F.broadcast(frequent), "label").select("label", "vector").mapInPandas(
        sums, "label long, place int, rows long, total double"
    )
    means = parts.groupBy("label", "place").agg(F.sum("total").alias("total")).toPandas()
    if means.empty:
        return np.zeros((0, 0))
    table = means.pivot(index="label", columns="place", values="total").fillna(0).to_numpy()
    return table / np.maximum(np.linalg.norm(table, axis=1), 1e-300)[:, None]


class Windows:
    """Rows of a cell in windows of alike angles, with bounds for the scores of anchors."""

    def __init__(self, rows: pd.DataFrame) -> None:
        angles = _matrix(rows["angles"])
        nearest = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(rows), int)
        angle = angles[np.arange(len(rows)), nearest] if angles.shape[1] else np.zeros(len(rows))
        order = np.lexsort((angle, nearest, rows["label"]))
        self.label, self.id = rows["label"].to_numpy()[order], rows["id"].to_numpy()[order]
        self.vectors, norm, angles = _matrix(rows["vector"])[order], rows["norm"].to_numpy()[order], angles[order]
        self.cuts = np.arange(0, len(rows), WINDOW)
        self.norms = np.minimum.reduceat(norm, self.cuts), np.maximum.reduceat(norm, self.cuts)
        self.angles = np.minimum.reduceat(angles, self.cuts), np.maximum.reduceat(angles, self.cuts)
        self.sizes = np.diff(self.cuts, append=len(rows))
        self.labels = self.label[self.cuts], self.label[self.cuts + self.sizes - 1]

    def bounds(self, norm: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have with a row of each window."""
        least, most = np.zeros((2, len(norm), len(self.cuts)))
        most += np.pi
        for low, high, own in zip(self.angles[0].T, self.angles[1].T, angles.T, strict=True):
            own = own[:, None]
            least = np.maximum(least, np.maximum(own - high, low - own))
            most = np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low))
        top, bottom = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
        few, many = (norm[:, None] * n for n in self.norms)
        room = SLACK * many + SLACK
        return np.where(bottom < 0, bottom * many, bottom * few) - room, np.where(top > 0, top * many, top * few) + room

    def scores(self, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and labels of a window's rows, smallest id first, and their scores with each of ``anchors``."""
        at = slice(self.cuts[window], self.cuts[window] + self.sizes[window])
        order = np.argsort(self.id[at], kind="stable")
        a, b = _common_width(anchors, self.vectors[at][order])
        return self.id[at][order], self.label[at][order], a @ b.T


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` greatest scores in each row, first columns first among equals; never -inf."""
    if scores.shape[1] > count:
        limit = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
        above, equal = scores > limit, scores == limit
        chosen = above | (equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True)))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores > -np.inf))


def _collected(parts: list[tuple[np.ndarray, ...]], count: int) -> pd.DataFrame:
    """The best ``count`` of (anchor, position, other, score) for each anchor and position."""
    names = [field.split()[0] for field in FOUND.split(", ")]
    found = pd.DataFrame({n: np.concatenate([np.empty(0), *c]) for n, c in zip(names, zip(*parts), strict=True)} if parts else {n: [] for n in names})
    found = found.astype({"anchor": "int64", "position": "int32", "other": "int64", "score": "float64"})
    found = found.sort_values(["anchor", "position", "score", "other"], ascending=[True, True, False, True])
    return found.groupby(["anchor", "position"]).head(count)


def _positives(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The best rows of each anchor's own label in a cell."""

    def find(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        parts: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(anchors):
            windows, vectors = Windows(rows), _matrix(anchors["vector"])
            ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()[:, None]
            least, most = windows.bounds(anchors["norm"].to_numpy(), _matrix(anchors["angles"]))
            first, last = windows.labels
            # A window of the anchor's label that holds enough others settles what the best score at least.
            enough = (first == labels) & (last == labels) & (windows.sizes > count)
            settled = np.where(enough, least, -np.inf).max(axis=1, keepdims=True)
            wanted = (first <= labels) & (labels <= last) & (most >= settled)
            for window in np.flatnonzero(wanted.any(axis=0)):
                chosen = np.flatnonzero(wanted[:, window])
                others, kinds, scores = windows.scores(window, vectors[chosen])
                scores = np.where((kinds == labels[chosen]) & (others != ids[chosen, None]), scores, -np.inf)
                row, column = _best(scores, count)
                parts.append((ids[chosen[row]], np.zeros(len(row)), others[column], scores[row, column]))
        return _collected(parts, count)

    return find


def _negatives(count: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The best rows of other labels in a cell, within the range that each positive's score allows."""

    def find(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        parts: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(anchors):
            windows, vectors = Windows(rows), _matrix(anchors["vector"])
            ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()[:, None]
            least, most = windows.bounds(anchors["norm"].to_numpy(), _matrix(anchors["angles"]))
            positives = np.full((len(anchors), max(map(len, anchors["positives"]))), np.nan)
            for row, scores in enumerate(anchors["positives"]):
                positives[row, : len(scores)] = scores
            first, last = windows.labels
            reaches = [(100 * most >= low * p) & (100 * least <= high * p) for p in positives.T[:, :, None]]
            wanted = np.any(reaches, axis=0) & ~((first == labels) & (last == labels))
            for window in np.flatnonzero(wanted.any(axis=0)):
                chosen = np.flatnonzero(wanted[:, window])
                others, kinds, scores = windows.scores(window, vectors[chosen])
                scores = np.where(kinds != labels[chosen], scores, -np.inf)
                for position, positive in enumerate(positives[chosen].T):
                    positive = positive[:, None]
                    inside = (low * positive <= 100 * scores) & (100 * scores <= high * positive)
                    row, column = _best(np.where(inside, scores, -np.inf), count)
                    place = np.full(len(row), position)
                    parts.append((ids[chosen[row]], place, others[column], scores[row, column]))
        return _collected(parts, count)

    return find


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of all cells for each anchor and position, with their ``rank``."""
    order = Window.partitionBy("anchor", "position").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: float = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Columns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components times ``scale`` are rounded down; scores are the inner products of
    those, exact up to 2**53. For each row with ``is_anchor`` and each of its best
    ``positives`` rows of the same label, the result has the best ``negatives``
    rows of other labels that score ``low`` to ``high`` per cent of the positive.
    Among equal scores the smaller key comes first. Rows with a NULL key, label or vector, or
    with a component that is NULL or not finite, take no part. Missing components of
    shorter vectors are 0. A row is never its own positive; of several anchors with
    one key, one counts, while other repeated rows count each.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))
    chosen = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    named = rows.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), chosen, F.col(vector).alias("vector"))
    whole = named.mapInPandas(_scaled(scale), "id long, label long, is_anchor boolean, vector binary")
    ready = stored(whole.mapInPandas(_with_angles(_reference_directions(whole)), "id long, label long, is_anchor boolean, vector binary, norm double, angles binary"))
    anchors = ready.where("is_anchor").drop("is_anchor").dropDuplicates(["id"])
    ready = ready.drop("is_anchor")

    # Every anchor meets every row in one cell. Few rows still give every core some.
    count, parallel = ready.count(), ready.sparkSession.sparkContext.defaultParallelism
    down, across = max(-(-count // CELL), 2 * parallel), -(-anchors.count() // CELL) or 1

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def in_cells(questions: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
        left = ready.select("*", part(down).alias("down"), every(across).alias("across")).groupBy("down", "across")
        right = questions.select("*", every(down).alias("down"), part(across).alias("across")).groupBy("down", "across")
        return left.cogroup(right).applyInPandas(find, FOUND)

    best = stored(_ranked(in_cells(anchors, _positives(positives)), positives))
    scores = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best"))
    asked = stored(anchors.join(scores, "id").select(*anchors.columns, F.col("best.score").alias("positives")))
    found = _ranked(in_cells(asked, _negatives(negatives, low, high)), negatives)
    of = best.select("anchor", (F.col("rank") - 1).alias("position"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor", "position"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("other").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )
