"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of integer vectors, so they are exact. Every vector's
angles to a few reference directions are stored with it, and rows lie together by
label and by their nearest direction. For a chunk of rows and an anchor, the
triangle inequality on these angles gives the range of their cosines, and with the
norms the range of their scores. Only chunks whose range overlaps what an anchor
still looks for are scored.

Anchors are sent to the rows in blocks of bounded size. Each task keeps the best
few rows of an anchor, and the tasks' findings are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretap.llm.common import materialise

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies within these percentages of the positive's.
LOW_PERCENT = 30
HIGH_PERCENT = 90
DIRECTIONS = 16
# Anchors of one pass over the rows, and rows scored at a time.
BLOCK_ANCHORS = 10_000
CHUNK_ROWS = 1_024
# Angles are rounded; intervals are widened by this, in radians and as a share of the norms.
SLACK = 1e-6
# Sums below this are exact in double precision.
EXACT = 2.0**53
LOWEST = -(2**63)

_FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    """The lists of ``column`` as rows, shorter ones filled with 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), width), dtype)
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Vectors:
    """Rows with their ids, labels, integer vectors, norms and stored angles."""

    def __init__(self, table: pa.RecordBatch | pa.Table, width: int):
        self.id, self.label = (np.asarray(table[c]) for c in ("vec_id", "label"))
        self.vector = _matrix(table["vector"], width, np.int64)
        self.norm = np.asarray(table["norm"])
        self.angles = _matrix(table["angles"], DIRECTIONS, np.float64)

    def part(self, which: np.ndarray | slice) -> Vectors:
        out = object.__new__(Vectors)
        out.__dict__ = {name: values[which] for name, values in self.__dict__.items()}
        return out

    def score_range(self, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, bounds of its scores with all of ``rows``."""
        low, high = rows.angles.min(axis=0), rows.angles.max(axis=0)
        nearest = np.maximum(self.angles - high, low - self.angles).max(axis=1) - SLACK
        farthest = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1) + SLACK
        most, least = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
        short, long = rows.norm.min(), rows.norm.max()
        rounding = SLACK * self.norm * long + 1
        return (self.norm * least * np.where(least < 0, long, short) - rounding,
                self.norm * most * np.where(most > 0, long, short) + rounding)

    def scores(self, rows: Vectors) -> np.ndarray:
        """The exact inner products with ``rows``."""
        if self.norm.max() * rows.norm.max() < EXACT:
            return (self.vector.astype(np.float64) @ rows.vector.T.astype(np.float64)).astype(np.int64)
        return self.vector @ rows.vector.T


class Best:
    """The ``k`` best (score, id) of each of ``n`` searches: high scores, then small ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.least = np.full(n, LOWEST)
        self._held = [np.empty((3, 0), np.int64)]
        self._limit = max(100_000, 4 * n * k)

    def offer(self, searches: np.ndarray, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray) -> None:
        """Adds row ``ids`` with ``scores`` (a search each, by id) where ``wanted``."""
        if scores.shape[1] > self.k and np.count_nonzero(wanted) > 4 * self.k * len(searches):
            kth = np.partition(np.where(wanted, scores, LOWEST), -self.k, axis=1)[:, -self.k]
            wanted = wanted & (scores >= kth[:, None])
        search, row = np.nonzero(wanted)
        self._held.append(np.stack([searches[search], scores[search, row], ids[row]]))
        if sum(h.shape[1] for h in self._held) > self._limit:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drops all but the best; returns their searches, scores and ids."""
        search, score, row_id = np.concatenate(self._held, axis=1)
        order = np.lexsort((row_id, ~score, search))
        search, score, row_id = search[order], score[order], row_id[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        kept = rank < self.k
        self._held = [np.stack([search[kept], score[kept], row_id[kept]])]
        last = rank == self.k - 1
        self.least[search[last]] = score[last]
        return tuple(self._held[0])


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Vectors]:
    """The rows in chunks of one label."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = Vectors(batch, width)
        cuts = [0, *(np.flatnonzero(np.diff(rows.label)) + 1).tolist(), len(rows.id)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            for at in range(start, stop, CHUNK_ROWS):
                yield rows.part(slice(at, min(at + CHUNK_ROWS, stop)))


def with_angles(vectors: DataFrame, scale: int = SCALE) -> tuple[DataFrame, int]:
    """The usable rows of ``vectors`` as (vec_id, label, vector, norm, angles),
    written out by label and nearest reference direction; and the vectors' length.

    The reference directions are the rows with the smallest hash of their id.
    """
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = materialise(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
                       .dropDuplicates(["vec_id"]), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).toArrow()
    directions = _matrix(picked["vector"], width, np.float64) if len(picked) else np.zeros((0, width))
    directions = directions / np.maximum(np.linalg.norm(directions, axis=1), 1e-300)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"], width, np.float64)
            norm = np.linalg.norm(values, axis=1)
            cosines = values @ directions.T / np.maximum(norm, 1e-300)[:, None]
            angles = np.full((len(norm), DIRECTIONS), np.pi / 2)
            angles[:, :len(directions)] = np.arccos(np.clip(cosines, -1, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norm), pa.array(list(angles), pa.list_(pa.float64())), pa.array(angles.argmin(axis=1)),
                 pa.array(angles.min(axis=1))], names=["vec_id", "label", "vector", "norm", "angles", "cell", "angle"])

    placed = rows.mapInArrow(run, "vec_id long, label long, vector array<long>, norm double, angles array<double>, "
                                  "cell long, angle double")
    order = ["label", "cell", "angle", "vec_id"]
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cell", "angle")
    return materialise(placed, "angles"), width


def _ranked(found: DataFrame, by: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(anchors: Vectors, width: int, k: int) -> Callable:
    """Per task, the best rows of each anchor's own label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.id), k)
        for rows in _chunks(batches, width):
            own = np.flatnonzero(anchors.label == rows.label[0])
            if len(own):
                own = own[anchors.part(own).score_range(rows)[1] >= best.least[own]]
            if len(own):
                scores = anchors.part(own).scores(rows)
                wanted = (scores >= best.least[own, None]) & (anchors.id[own, None] != rows.id)
                best.offer(own, scores, wanted, rows.id)
        anchor, score, row_id = best.settle()
        yield pa.record_batch({"anchor_id": anchors.id[anchor], "positive_id": row_id, "positive_score": score})

    return run


def _negatives(anchors: Vectors, positives: pa.Table, width: int, k: int, low: int, high: int) -> Callable:
    """Per task, the best rows of another label within each positive's window."""
    place = {int(a): i for i, a in enumerate(anchors.id)}
    anchor = np.array([place[a] for a in positives["anchor_id"].to_pylist()], np.int64)
    positive_id, score = (np.asarray(positives[c]) for c in ("positive_id", "positive_score"))
    # Whole scores within the percentages, in exact arithmetic.
    lowest = np.array([-(-low * s // 100) for s in score.tolist()], np.int64)
    highest = np.array([high * s // 100 for s in score.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchor), k)
        for rows in _chunks(batches, width):
            under, over = anchors.score_range(rows)
            floor = np.maximum(lowest, best.least)
            open_ = np.flatnonzero((anchors.label[anchor] != rows.label[0]) & (floor <= highest)
                                   & (over[anchor] >= floor) & (under[anchor] <= highest))
            if not len(open_):
                continue
            used, at = np.unique(anchor[open_], return_inverse=True)
            scores = anchors.part(used).scores(rows)
            for start in range(0, len(open_), CHUNK_ROWS):
                some = slice(start, start + CHUNK_ROWS)
                searches, s = open_[some], scores[at[some]]
                best.offer(searches, s, (s >= floor[searches, None]) & (s <= highest[searches, None]), rows.id)
        search, found, row_id = best.settle()
        yield pa.record_batch({
            "anchor_id": anchors.id[anchor[search]], "positive_id": positive_id[search], "positive_score": score[search],
            "negative_id": row_id, "negative_score": found})

    return run


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, scale: int = SCALE,
                   block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for the rows of ``vectors`` (vec_id, label, embedding) that ``is_anchor`` names.

    A component x counts as floor(``scale`` * x). An anchor's positives are its best
    ``positives`` other rows of the same label; for each, the best ``negatives``
    rows of other labels follow whose score lies between ``low_percent`` and
    ``high_percent`` of the positive's. Ties go to the smaller vec_id. Rows with a
    null id, label, vector or component, or a component that isn't finite, take no
    part. A repeated vec_id counts once, and a shorter vector as if filled with
    zeros. Scores must fit a long. Without anchors or rows the result is empty.
    """
    rows, width = with_angles(vectors, scale)
    anchors = materialise(rows.where(is_anchor), "anchors")
    blocks = max(1, math.ceil(anchors.count() * 1.25 / block_anchors))
    found = None
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(held):
            continue
        queries = Vectors(held, width)
        nearest = rows.mapInArrow(_positives(queries, width, positives),
                                  "anchor_id long, positive_id long, positive_score long")
        nearest = _ranked(nearest, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").toArrow()
        if not len(nearest):
            continue
        part = rows.mapInArrow(_negatives(queries, nearest, width, negatives, low_percent, high_percent), _FOUND)
        part = _ranked(part, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], _FOUND + ", rank int")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
