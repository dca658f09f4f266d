"""Approximate nearest neighbours by low-dimensional stable projections.

Vectors are projected on eight random Gaussian directions.  The squared distance of two
projections, divided by that of the vectors themselves, follows a chi-square
distribution with eight degrees of freedom.  So a query visits vectors in the order of
projected distance, measures their true distance, and stops once a vector as near as the
k-th found would lie so far out in the projection with a probability below 0.02.

The projected space is cut into cells by a kd-tree fitted on a bounded sample; every
vector is indexed.  A query first searches the cell that it lies in.  The distance found
there tells, by the same test, which other cells it must visit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lookback.llm.storage import read, stored

DIRECTIONS = 8
MISS = 0.02
NEIGHBOURS = 10
# Vectors that one task indexes, and queries that it answers, at once.
CELL_VECTORS = 4096
CELL_QUERIES = 4096
LEAF_VECTORS = 32
MOST_CELLS = 256
SAMPLE_VECTORS = 20_000


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function with an even number of degrees of freedom."""
    half = np.asarray(x, float) / 2
    terms = [half ** i / math.factorial(i) for i in range(DIRECTIONS // 2)]
    with np.errstate(invalid="ignore", over="ignore"):
        return np.where(half > 300, 1.0, 1 - np.exp(-np.minimum(half, 300)) * np.minimum(sum(terms), 1e300))


def far_enough(projected: np.ndarray, distance: np.ndarray | float) -> np.ndarray:
    """Whether vectors at this projected distance may be left out."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(projected > 0, (projected / distance) ** 2, 0)
    return chi_square(ratio) >= 1 - MISS


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, DIRECTIONS))


class Tree:
    """A kd-tree whose leaves are boxes that cover the space."""

    def __init__(self, points: np.ndarray, leaf: int, most: int = 1 << 30, tight: bool = False):
        self.low, self.high, self.members = [], [], []
        self.tight = tight
        depth = min(math.ceil(math.log2(max(1, len(points) / leaf))), int(math.log2(most)))
        box = np.full((2, points.shape[1]), np.inf)
        self._split(points, np.arange(len(points)), -box[0], box[1], depth)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, points, rows, low, high, depth) -> None:
        inside = points[rows]
        axis = int(np.ptp(inside, axis=0).argmax()) if len(rows) > 1 else 0
        cut = np.median(inside[:, axis]) if len(rows) > 1 else 0.0
        left = inside[:, axis] < cut if len(rows) > 1 else np.zeros(len(rows), bool)
        if depth <= 0 or not left.any():
            if self.tight and len(rows):
                low, high = inside.min(axis=0), inside.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.members.append(rows)
            return
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        self._split(points, rows[left], low, below, depth - 1)
        self._split(points, rows[~left], above, high, depth - 1)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Distance of each point to each box."""
        out = np.zeros((len(points), len(self.low)))
        for k in range(points.shape[1]):
            p = points[:, k, None]
            out += np.maximum(np.maximum(self.low[:, k] - p, p - self.high[:, k]), 0) ** 2
        return np.sqrt(out)

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The box that holds each point; a point on a border belongs to the upper one."""
        out = np.zeros(len(points), np.int64)
        for i in range(len(self.low)):
            out[((points >= self.low[i]) & (points < self.high[i])).all(axis=1)] = i
        return out


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           bounds: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the ``k`` nearest vectors found for each query among
    ``vectors``; ``bounds`` are distances that need not be exceeded."""
    matrix = directions(vectors.shape[1])
    tree = Tree(vectors @ matrix, LEAF_VECTORS, tight=True)
    rows = []
    for q, query_id, bound, near in zip(queries, query_ids, bounds, tree.distances(queries @ matrix)):
        order = np.argsort(near, kind="stable")
        best, best_ids, at, step = np.empty(0), np.empty(0, np.int64), 0, 4
        while at < len(order) and not far_enough(near[order[at]], bound):
            members = np.concatenate([tree.members[i] for i in order[at:at + step]])
            members = members[ids[members] != query_id]
            found = np.sqrt(((vectors[members] - q) ** 2).sum(axis=1))
            best, best_ids = np.concatenate([best, found]), np.concatenate([best_ids, ids[members]])
            keep = np.lexsort((best_ids, best))[:k]
            best, best_ids = best[keep], best_ids[keep]
            if len(best) == k:
                bound = min(bound, best[-1])
            at, step = at + step, step * 2
        rows += [(int(query_id), int(i), float(d)) for i, d in zip(best_ids, best)]
    return rows


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``) where ``is_query`` holds,
    the ``k`` nearest other rows found: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance.  Ties go to the smaller ``vec_id``.

    Vectors that are null, empty, zero, or hold null or non-finite components take no
    part, and only vectors of the same length are compared.  Of equal vectors, the
    ``k`` + 1 with the smallest ids are indexed; the others cannot be among the nearest.
    """
    usable = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & _usable("embedding"))
    queries = usable.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"])
    copies = W.partitionBy(F.xxhash64("embedding"), F.size("embedding")).orderBy("vec_id")
    points = stored(usable.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
                    .select("vec_id", "embedding", F.size("embedding").alias("size")), "vectors")
    sizes = {r["size"]: r["n"] for r in points.groupBy("size").agg(F.count("*").alias("n")).collect()}
    share = min(1.0, 1.2 * SAMPLE_VECTORS / max(1, sum(sizes.values())))
    drawn = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(SAMPLE_VECTORS).toPandas()
    trees = {}
    for size, n in sizes.items():
        sample = drawn[drawn["size"] == size]["embedding"]
        projected = _matrix(sample) @ directions(size) if len(sample) else np.zeros((1, DIRECTIONS))
        cells = 1 << max(0, math.ceil(math.log2(n / CELL_VECTORS)))
        tree = Tree(projected, max(1, len(projected) / cells), MOST_CELLS)
        trees[size] = tree, max(1, math.ceil(n / CELL_VECTORS / len(tree.low)))
    shared = points.sparkSession.sparkContext.broadcast(trees)

    def home(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                tree, _ = shared.value[size]
                yield part.assign(size=size, cell=tree.cell(_matrix(part["embedding"]) @ directions(size)))

    spread = {size: split for size, (_, split) in trees.items()}
    split = F.coalesce(F.create_map(*[F.lit(x) for kv in spread.items() for x in kv])[F.col("size")], F.lit(1)) if spread else F.lit(1)
    indexed = (points.select("vec_id", "embedding").mapInPandas(home, "vec_id long, embedding array<float>, size int, cell long")
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), split)))
    key = ["size", "cell", "part", "chunk"]

    def visit(asked: DataFrame) -> DataFrame:
        """Search the cells that ``asked``, a stored table, names for each query.  Only cells
        with many queries are copied, once for every ``CELL_QUERIES`` of them."""
        def answer(cell: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            rows = []
            if len(cell) and len(wanted):
                rows = search(_matrix(cell["embedding"]), cell["vec_id"].to_numpy(), _matrix(wanted["embedding"]),
                              wanted["query_id"].to_numpy(), wanted["bound"].to_numpy(), k)
            return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

        # One row per cell: at most MOST_CELLS for each vector length.
        chunks = F.broadcast(asked.groupBy("size", "cell").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("chunks")))
        everywhere = (asked.join(chunks, ["size", "cell"])
                      .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), split.cast("long") - 1)))
                      .withColumn("chunk", F.pmod(F.xxhash64("query_id"), "chunks")).drop("chunks"))
        searched = (indexed.join(chunks, ["size", "cell"])
                    .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks"))
        return (searched.groupBy(*key).cogroup(everywhere.groupBy(*key))
                .applyInPandas(answer, "query_id long, vec_id long, score double"))

    at_home = stored(queries.mapInPandas(home, "query_id long, embedding array<float>, size int, cell long"), "near-queries")
    first = stored(visit(at_home.withColumn("bound", F.lit(float("inf")))), "near-home")
    reached = first.groupBy("query_id").agg(F.max("score").alias("bound"), F.count("*").alias("n"))

    def elsewhere(batches):
        for batch in batches:
            for size, part in batch.groupby("size"):
                tree, _ = shared.value[size]
                gaps = tree.distances(_matrix(part["embedding"]) @ directions(size))
                wanted = ~far_enough(gaps, part["bound"].to_numpy()[:, None])
                wanted[np.arange(len(part)), part["cell"].to_numpy()] = False
                query, cell = np.nonzero(wanted)
                yield part.iloc[query].assign(cell=cell)

    # Several parts of a cell may give more than k rows; their k-th distance is a bound too.
    bounded = at_home.join(reached, "query_id", "left").withColumn(
        "bound", F.when(F.col("n") >= k, F.col("bound")).otherwise(float("inf"))).drop("n")
    further = visit(stored(bounded.mapInPandas(
        elsewhere, "query_id long, embedding array<float>, size int, cell long, bound double"), "near-cells"))
    ranked = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (first.union(further).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
