"""Hard negatives for contrastive training by a vertical scan of the vectors (BOND).

Vectors are compared by their integer inner product.  The rows of a task are held by
dimension.  For each anchor the dimensions are read by falling magnitude of the anchor's
own component, a few at a time.  The least and greatest values of the dimensions still
unread bound what they can add to a row's partial score, and rows that can no longer
matter leave the set of candidates before the rest is read.

Anchors are handled in blocks of bounded size, each sent to all tasks, so the vectors
are never shuffled and no task holds more than a block of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lookback.llm.storage import stored
from lookback.session import work_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Negatives score between these percentages of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Anchors sent to all tasks at once, and vectors that a task scans at once.
ANCHOR_BLOCK = 4096
ROW_BLOCK = 16_384
FIRST_DIMENSIONS = 4
_FOUND = "anchor_id long, vec_id long, score long"


class VerticalBlock:
    """Vectors of one length, held by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(rows.T)
        self.low, self.high = rows.min(axis=0), rows.max(axis=0)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, least: np.ndarray, most: np.ndarray,
             best: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose score lies in one of the windows [``least``, ``most``]
        and may be among the ``best`` highest there, with their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the dimensions from the k-th on add at least and at most.
        rest_low, rest_high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in ends)
        partial, read, step = np.zeros(len(rows), np.int64), 0, FIRST_DIMENSIONS
        while read < len(order) and len(rows):
            part = order[read:read + step]
            partial += anchor[part] @ self.columns[part][:, rows]
            read, step = read + len(part), step * 2
            lower, upper = partial + rest_low[read], partial + rest_high[read]
            keep = np.zeros(len(rows), bool)
            for a, b in zip(least, most):
                sure = lower[(lower >= a) & (upper <= b)]
                if len(sure) > best:
                    a = np.partition(sure, -best)[-best]
                keep |= (upper >= a) & (lower <= b)
            rows, partial = rows[keep], partial[keep]
        return rows, partial


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[VerticalBlock]:
    """Blocks of vectors of equal length from rows of ``vec_id``, ``label``, ``vector``."""
    held: dict[int, list[tuple]] = {}

    def block(size: int) -> VerticalBlock:
        ids, labels, rows = zip(*held.pop(size))
        return VerticalBlock(np.concatenate(ids), np.concatenate(labels), np.concatenate(rows))

    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        vectors = batch.column(2)
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            rows = vectors.take(pa.array(same)).flatten().to_numpy().reshape(len(same), size)
            held.setdefault(size, []).append((ids[same], labels[same], rows))
            if sum(len(x[0]) for x in held[size]) >= ROW_BLOCK:
                yield block(size)
    for size in list(held):
        yield block(size)


def _search(vectors: DataFrame, anchors: list[tuple], same_label: bool, best: int) -> DataFrame:
    """For each anchor (``vec_id``, ``label``, ``vector``, windows) the rows of its label,
    or of other labels, that may be among the ``best`` in one of its windows."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        [(i, label, np.array(vector, np.int64), *np.array(windows, np.int64).reshape(-1, 2).T)
         for i, label, vector, windows in anchors])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            names = np.unique(block.labels)
            wanted = {x: np.flatnonzero((block.labels == x) == same_label) for x in names.tolist()}
            everywhere = np.arange(0 if same_label else len(block.ids))
            found = []
            for anchor_id, label, vector, least, most in shared.value:
                if len(vector) == len(block.columns) and len(least):
                    rows = wanted.get(label, everywhere)
                    rows, scores = block.scan(vector, rows[block.ids[rows] != anchor_id], least, most, best)
                    found.append((np.full(len(rows), anchor_id), block.ids[rows], scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["anchor_id", "vec_id", "score"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(scan, _FOUND)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score within the window: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; a component x counts as the
    whole number floor(256 * x).  Higher scores come first, ties go to the smaller
    ``vec_id``.  Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, and only vectors of one length are compared.  Of anchor rows
    that share an id one is used; other repeated rows count each.  Scores are exact below
    2**63.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stored(vectors.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
                    .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
                    .select("vec_id", F.col("label").cast("long").alias("label"), "is_anchor",
                            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")), "vectors")
    anchors = stored(usable.where("is_anchor").dropDuplicates(["vec_id"]), "anchors")
    blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    folder = work_dir(vectors.sparkSession, "hard-negatives")
    first = F.row_number().over(W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    everything = [(-(1 << 62), 1 << 62)]
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        near = stored(_search(usable, [(a.vec_id, a.label, a.vector, everything) for a in some], True, positives)
                      .withColumn("nth", first).where(F.col("nth") <= positives)
                      .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        windows: dict[int, set] = {}
        for row in near.select("anchor_id", "positive_score").collect():
            least, most = (row.positive_score * p for p in (LEAST_PERCENT, MOST_PERCENT))
            if least <= most:
                windows.setdefault(row.anchor_id, set()).add((-(-least // 100), most // 100))
        others = _search(usable, [(a.vec_id, a.label, a.vector, sorted(windows.get(a.vec_id, ()))) for a in some], False, negatives)
        inside = (100 * F.col("score")).between(LEAST_PERCENT * F.col("positive_score"), MOST_PERCENT * F.col("positive_score"))
        nth = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        (near.join(others, "anchor_id").where(inside).withColumn("rank", nth).where(F.col("rank") <= negatives)
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(folder))
    return vectors.sparkSession.read.parquet(folder)
