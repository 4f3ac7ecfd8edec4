"""Hard negatives for contrastive training, found through summaries of vector segments.

Every vector is cut into segments, and each segment's mean and deviation are
stored with it. The inner product of two segments of n components differs from
n times the product of their means by at most n times the product of their
deviations, so a few numbers per vector bound a score from both sides. Pairs
are first bounded by a few long segments; those that may still count are
bounded again by short segments; only what passes that is scored exactly.

Anchors are taken a bounded block at a time and held against all vectors.
Each task keeps only the best few rows of each anchor, so what is shuffled
grows with the anchors, not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import output_path
from .positions import with_positions

#: Short segments of a vector; a long one is four of them.
SEGMENTS, MERGED = 16, 4
#: Components of larger magnitude would take scores out of 64 bits.
LARGEST = 1 << 25
ANCHORS_AT_ONCE = 1 << 15
#: Anchors and rows that a task compares in one step.
STEP_ANCHORS, STEP_ROWS = 512, 4096
LOWEST, HIGHEST = -(1 << 62), 1 << 62


class Vectors(NamedTuple):
    """Rows as arrays: ids, labels, components, and the scaled means and deviations of short segments."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def slice(self, start: int, stop: int) -> Vectors:
        return Vectors(*(x[start:stop] for x in self))


def summarise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the deviation of each segment, times the square root of its length."""
    parts = values.reshape(len(values), SEGMENTS, -1).astype(np.float64)
    root = np.sqrt(parts.shape[2])
    return parts.mean(axis=2) * root, parts.std(axis=2) * root


def merge(means: np.ndarray, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summaries of segments that each consist of several of the given ones."""
    m, d = (x.reshape(len(x), -1, MERGED) for x in (means, deviations))
    mean = m.sum(axis=2) / np.sqrt(MERGED)
    squares = (m * m + d * d).sum(axis=2)
    return mean, np.sqrt(np.maximum(squares - mean * mean, 0))


class Search:
    """The ``most`` best rows within each window of scores of each anchor, as far as rows have been seen.

    ``low`` and ``high`` are the least and the highest score of the windows,
    one row per anchor. ``same_label`` says whether rows need the anchor's
    label or a different one; an anchor is never found for itself.
    """

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, most: int, same_label: bool):
        self.anchors, self.low, self.high, self.most, self.same_label = anchors, low.copy(), high, most, same_label
        self.long = merge(anchors.means, anchors.deviations)
        self.found = [np.zeros((0, 3), np.int64) for _ in range(low.shape[1])]

    def add(self, rows: Vectors) -> None:
        done, step = 0, 64  # few rows first, so that most are met when good ones are known
        while done < len(rows.ids):
            part = rows.slice(done, done + step)
            long = merge(part.means, part.deviations)
            for start in range(0, len(self.anchors.ids), STEP_ANCHORS):
                self._compare(slice(start, start + STEP_ANCHORS), part, long)
            done, step = done + step, min(step * 4, STEP_ROWS)

    def _compare(self, at: slice, rows: Vectors, long: tuple[np.ndarray, np.ndarray]) -> None:
        own, low, high = self.anchors.slice(at.start, at.stop), self.low[at].min(axis=1), self.high[at].max(axis=1)
        largest = np.abs(own.values).max(initial=0) * float(np.abs(rows.values).max(initial=0))
        slack = 1 + 1e-13 * own.values.shape[1] * largest  # for rounding
        middle, around = self.long[0][at] @ long[0].T, self.long[1][at] @ long[1].T
        possible = (middle + around >= (low - slack)[:, None]) & (middle - around <= (high + slack)[:, None])
        possible &= (own.labels[:, None] == rows.labels) == self.same_label
        possible &= own.ids[:, None] != rows.ids
        a, r = np.nonzero(possible)
        for start in range(0, len(a), 1 << 17):
            x, y = a[start : start + (1 << 17)], r[start : start + (1 << 17)]
            middle = np.einsum("ij,ij->i", own.means[x], rows.means[y])
            around = np.einsum("ij,ij->i", own.deviations[x], rows.deviations[y])
            left = (middle + around >= low[x] - slack) & (middle - around <= high[x] + slack)
            x, y = x[left], y[left]
            scores = np.einsum("ij,ij->i", own.values[x], rows.values[y])
            self._keep(x + at.start, scores, rows.ids[y])

    def _keep(self, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, before in enumerate(self.found):
            fits = (scores >= self.low[anchor, w]) & (scores <= self.high[anchor, w])
            if fits.any():
                new = np.column_stack([anchor[fits], scores[fits], ids[fits]])
                both = np.concatenate([before, new])
                both = both[np.lexsort((both[:, 2], -both[:, 1], both[:, 0]))]
                first = np.searchsorted(both[:, 0], both[:, 0])
                place = np.arange(len(both)) - first
                self.found[w] = both = both[place < self.most]
                last = place[place < self.most] == self.most - 1
                self.low[both[last, 0], w] = both[last, 1]


def _vectors(batch: pa.RecordBatch | pa.Table) -> Vectors:
    ids, labels, *arrays = (batch.column(name) for name in ("id", "label", "values", "means", "deviations"))
    flat = [(a.combine_chunks() if isinstance(a, pa.ChunkedArray) else a).flatten().to_numpy() for a in arrays]
    return Vectors(ids.to_numpy(), labels.to_numpy(), *(x.reshape(len(ids), -1) if len(ids) else x.reshape(0, SEGMENTS) for x in flat))


def _search(
    rows: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, most: int, same_label: bool
) -> DataFrame:
    """``(anchor_id, window, id, score)``: the best ``most`` rows of all tasks in each window of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast((tuple(anchors), low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vectors(*shared.value[0])
        state = Search(own, *shared.value[1:], most, same_label)
        for batch in batches:
            state.add(_vectors(batch))
        for window, found in enumerate(state.found):
            columns = [own.ids[found[:, 0]], np.full(len(found), window, np.int32), found[:, 2], found[:, 1]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "window", "id", "score"])

    found = rows.mapInArrow(search, "anchor_id bigint, window int, id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _prepare(rows: DataFrame, vec_id: str, label: str, vector: str, scale: int) -> DataFrame:
    """Written rows ``(id, label, values, means, deviations)`` of all vectors that take part."""
    spark, path = rows.sparkSession, output_path(rows.sparkSession, "vectors")
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x * scale) < LARGEST))
    kept = rows.where(usable & F.col(vec_id).isNotNull() & F.col(label).isNotNull())
    kept = kept.select(F.col(vec_id).alias("id"), F.struct(F.col(label).cast("bigint").alias("label"), values.alias("values")).alias("row"))
    kept.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(f"{path}/rows")
    found = spark.read.parquet(f"{path}/rows")
    longest = found.agg(F.max(F.size("values"))).first()[0] or 0
    length = max(1, -(-longest // SEGMENTS)) * SEGMENTS

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(len(batch), length)
            means, deviations = (x.ravel() for x in summarise(values))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * SEGMENTS)
            summaries = [pa.ListArray.from_arrays(ends, x) for x in (means, deviations)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *summaries], names=["id", "label", "values", "means", "deviations"])

    padded = F.concat("values", F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size("values")))
    ddl = "id bigint, label bigint, values array<bigint>, means array<double>, deviations array<double>"
    found.select("id", "label", padded.alias("values")).mapInArrow(store, ddl).write.parquet(f"{path}/summaries")
    return spark.read.parquet(f"{path}/summaries")


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    A score is the inner product of two vectors whose components are
    multiplied by ``scale`` and rounded down. An anchor's positives are the
    rows of its label with the highest scores, its hard negatives for each of
    them the best rows of other labels that score at least ``least_percent``
    of a hundred of what the positive does and no more than that. Equal scores
    go by the smaller id; ``rank`` counts from 1.

    Rows without an id, a label or a vector, and rows with a missing, infinite
    or huge component (:data:`LARGEST` after scaling) take no part. Of
    different rows with one id the smallest by label and components counts. A
    vector shorter than others is taken as ended by zeros.
    """
    spark, path = rows.sparkSession, output_path(rows.sparkSession, "hard-negatives")
    stored = _prepare(rows, vec_id, label, vector, scale)
    chosen = stored.join(rows.where(anchors).select(F.col(vec_id).alias("id")).distinct(), "id", "left_semi")
    chosen = with_positions(chosen, [F.col("id")])
    n_blocks = -(-(chosen.agg(F.max("position")).first()[0] or 0) // ANCHORS_AT_ONCE)
    for block in range(n_blocks):
        within = F.col("position").between(block * ANCHORS_AT_ONCE + 1, (block + 1) * ANCHORS_AT_ONCE)
        _mine(stored, _vectors(chosen.where(within).toArrow()), n_positives, n_negatives, least_percent).write.parquet(f"{path}/{block}")
    ddl = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return spark.read.schema(ddl).parquet(*[f"{path}/{k}" for k in range(n_blocks)]) if n_blocks else spark.createDataFrame([], ddl)


def _mine(rows: DataFrame, anchors: Vectors, n_positives: int, n_negatives: int, least_percent: int) -> DataFrame:
    n = len(anchors.ids)
    everything = np.full((n, 1), LOWEST), np.full((n, 1), HIGHEST)
    positives = _search(rows, anchors, *everything, n_positives, True).select("anchor_id", "rank", "id", "score").toArrow()
    order = np.argsort(anchors.ids)
    at = order[np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy(), sorter=order)] if n else np.zeros(0, int)
    window, score = positives["rank"].to_numpy() - 1, positives["score"].to_numpy()
    low, high = np.full((n, n_positives), HIGHEST), np.full((n, n_positives), LOWEST)  # no score fits where there is no positive
    low[at, window], high[at, window] = -(-least_percent * score // 100), score
    spark: SparkSession = rows.sparkSession
    names = {"anchor_id": positives["anchor_id"], "window": pa.array(window, pa.int32())}
    known = spark.createDataFrame(pa.table(names | {"positive_id": positives["id"], "positive_score": positives["score"]}))
    found = _search(rows, anchors, low, high, n_negatives, False)
    return found.join(known, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
