"""Hard negatives for contrastive training, found exactly with inverted multi-indexes.

For an anchor and each of its nearest rows of the same label, the hard negatives are the best rows of
other labels whose score lies in a window just below the positive's.

Rows are dealt to shards of bounded size. A shard clusters each half of its vectors on its own; a
pair of half clusters is a cell. The inner product of an anchor with any row of a cell is at most
the sum of two half scores, each that of the centroid plus the anchor's length times the cluster's
radius. A heap visits the cells from the highest bound down and stops once no cell left can change
the result, so the rows found are those of a full comparison, whatever the clusters look like.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SHARD = 131_072
# Smaller tables are dealt to this many shards, so that all executors have work.
LEAST_SHARDS = 32
LEAST_ROWS_PER_SHARD = 8_192
# Clusters of each half: as many as leave this many rows in a cell, for a visit costs time too.
ROWS_PER_CELL = 512
MOST_CLUSTERS = 16
TRAINING_ROWS = 4_096
TRAINING_STEPS = 8
EXACT = 2.0**53


def mine_hard_negatives(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    label_col: str,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Find the best rows of other labels that score a little less than each of an anchor's positives.

    ``anchor`` says which rows are anchors. Components become ``floor(scale * x)``; a score is the
    inner product of these whole numbers. Higher scores come first, ties by smaller id. An anchor's
    positives are its first other rows of the same label. Negatives score between ``window`` percent
    of the positive's score, limits included. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; without a negative in the window an
    anchor and positive have no row.

    Rows with a NULL id, label, vector or component, or a component that isn't finite, take no part.
    Ids must be unique. Shorter vectors count as if they ended in zeros. Vectors too long for exact
    scores (beyond 2**53) raise an error.
    """
    vector = F.col(vector_col)
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & ~unusable
    rows = df.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), anchor.alias("asks")
    )
    count = rows.count()
    shards = max(-(-count // ROWS_PER_SHARD), min(LEAST_SHARDS, -(-count // LEAST_ROWS_PER_SHARD)), 1)
    anchors = rows.where("asks").drop("asks")
    rows = rows.drop("asks")

    none = F.array().cast("array<struct<id:long,score:long>>")
    near = _search(rows, anchors.withColumn("positives", none), shards, _positives(positives), scale)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    own = F.collect_list(F.struct(F.col("found_id").alias("id"), "score"))
    asked = anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(own.alias("positives")), "id")

    found = _search(rows, asked, shards, _negatives(negatives, window), scale)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _search(rows: DataFrame, anchors: DataFrame, shards: int, find: Callable, scale: int) -> DataFrame:
    """Ask every shard about every anchor. Only one shard's rows are in a task's memory at a time."""
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    dealt = dealt.withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType))
    asked = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = dealt.unionByName(asked).select("shard", F.col("positives").isNotNull().alias("asks"), "id", "label", "vector", "positives")
    schema = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    placed = both.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
    return placed.mapInArrow(lambda batches: _answer(batches, find, scale), schema)


def _answer(batches: Iterator[pa.RecordBatch], find: Callable, scale: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    index, shard = None, None
    for batch in batches:
        shard_of, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        cuts = np.flatnonzero((shard_of[1:] != shard_of[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(asks)]):
            if start == end:
                continue
            if shard_of[start] != shard:
                held, index, shard = [], None, shard_of[start]
            part = batch.slice(start, end - start)
            if not asks[start]:
                held.append(part)
                continue
            if held:
                index, held = MultiIndex(*_columns(pa.Table.from_batches(held), scale)), []
            if index is not None:
                yield _found(index, part, find, scale)


def _columns(table: pa.Table | pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-number vectors, the shorter ones filled up with zeros."""
    column = table["vector"]
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(lengths), max(2, lengths.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(lists.flatten().to_numpy().astype(float) * scale)
    return table["id"].to_numpy(), table["label"].to_numpy(zero_copy_only=False), vectors


def _found(index: MultiIndex, asked: pa.RecordBatch, find: Callable, scale: int) -> pa.RecordBatch:
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    parts = [np.empty((0, len(names)), np.int64)]
    for anchor, label, vector, positives in zip(*_columns(asked, scale), asked["positives"].to_pylist()):
        for positive, score, ids, scores in find(index, anchor, label, vector, positives):
            same = np.broadcast_to(np.array([anchor, positive, score], np.int64), (len(ids), 3))
            parts.append(np.column_stack([same, ids, scores.astype(np.int64)]))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts).T], names)


class MultiIndex:
    """The rows of a shard in cells, each a pair of clusters of the vectors' two halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.longest = np.sqrt((vectors**2).sum(axis=1).max())
        middle = vectors.shape[1] // 2
        self.clusters = min(MOST_CLUSTERS, 1 + int((len(ids) / ROWS_PER_CELL) ** 0.5))
        self.halves, cell = [], np.zeros(len(ids), np.int64)
        for part in (slice(0, middle), slice(middle, vectors.shape[1])):
            centroids, nearest = _clusters(vectors[:, part], self.clusters)
            away = np.linalg.norm(vectors[:, part] - centroids[nearest], axis=1)
            radii = np.zeros(len(centroids))
            np.maximum.at(radii, nearest, away)
            self.halves.append((part, centroids, radii))
            cell = cell * self.clusters + nearest
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(self.clusters**2 + 1))

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows and the highest score they can hold, from the highest down."""
        if self.longest * np.linalg.norm(vector) >= EXACT:
            raise ValueError("vectors are too long for exact scores")
        bounds, orders = [], []
        for part, centroids, radii in self.halves:
            half = np.zeros(part.stop - part.start)
            half[: len(vector[part])] = vector[part][: len(half)]
            score = centroids @ half + np.linalg.norm(half) * radii
            orders.append(np.argsort(-score).tolist())
            bounds.append(score[orders[-1]].tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            cell = orders[0][i] * self.clusters + orders[1][j]
            rows = slice(self.starts[cell], self.starts[cell + 1])
            if rows.start < rows.stop:
                # Half a unit covers rounding; scores are whole numbers.
                yield 0.5 - bound + abs(bound) * 1e-9, rows

    def scores(self, rows: slice, vector: np.ndarray) -> np.ndarray:
        width = min(len(vector), self.vectors.shape[1])
        return self.vectors[rows, :width] @ vector[:width]


def _clusters(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of at most ``count`` clusters, and the nearest one of each vector."""
    sample = vectors[:: -(-len(vectors) // TRAINING_ROWS)]
    centroids = sample[:: -(-len(sample) // count)].copy()

    def nearest(points: np.ndarray) -> np.ndarray:
        return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)

    for _ in range(TRAINING_STEPS):
        member = nearest(sample)
        for i in range(len(centroids)):
            if (own := member == i).any():
                centroids[i] = sample[own].mean(axis=0)
    return centroids, nearest(vectors)


class _Best:
    """The best ``size`` rows so far, by score and then by smaller id."""

    def __init__(self, size: int, least: float = -np.inf, most: float = np.inf):
        self.size, self.least, self.most = size, least, most
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if not fits.any():
            return
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        best = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.size:
            self.least = self.scores[-1]


def _positives(size: int) -> Callable:
    def find(index: MultiIndex, anchor: int, label: str, vector: np.ndarray, _: list) -> Iterator[tuple]:
        best = _Best(size)
        for bound, rows in index.cells(vector):
            if bound < best.least:
                break
            own = (index.labels[rows] == label) & (index.ids[rows] != anchor)
            best.add(index.ids[rows][own], index.scores(rows, vector)[own])
        yield anchor, 0, best.ids, best.scores

    return find


def _negatives(size: int, window: tuple[int, int]) -> Callable:
    low, high = window

    def find(index: MultiIndex, _: int, label: str, vector: np.ndarray, positives: list) -> Iterator[tuple]:
        # Whole numbers: the limits are rounded into the window.
        best = [_Best(size, -(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
        open_windows = [b for b in best if b.least <= b.most]
        for bound, rows in index.cells(vector):
            open_windows = [b for b in open_windows if bound >= b.least]
            if not open_windows:
                break
            other = index.labels[rows] != label
            ids, scores = index.ids[rows][other], index.scores(rows, vector)[other]
            for b in open_windows:
                b.add(ids, scores)
        for p, b in zip(positives, best):
            yield p["id"], p["score"], b.ids, b.scores

    return find
