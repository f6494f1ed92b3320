"""Nearest vectors by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again by a plane between two
random ones. A query visits leaves of all trees through one queue, those it
misses by the smallest margin first. Every vector of the table is then put into
the leaves it falls in and compared exactly with the queries that visit them.

Queries go out to the tasks in blocks of bounded size, so the table itself is
never shuffled; a task returns only its nearest few vectors for each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxoflow.llm.tables import read_table, row_keys, saved

# At most this many vectors shape the trees; all vectors are indexed.
SAMPLE_ROWS = 20_000
TREES = 12
LEAF_ROWS = 100
VISITED_LEAVES = 180
NEAREST = 5
# Queries compared in one pass over the table, on average.
QUERY_BLOCK = 8_192
# Queries and vectors compared at a time within a task.
QUERY_SLICE, VECTOR_SLICE = 1_024, 4_096


class Forest:
    """Planes of all trees in one matrix; a negative child is leaf ``-child - 1``."""

    def __init__(self, points: np.ndarray, trees: int, leaf_rows: int, random: np.random.Generator):
        planes: list[np.ndarray] = []
        cuts: list[float] = []
        children: list[list[int]] = []
        self.leaves = 0

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_rows:
                a, b = points[rows[random.choice(len(rows), 2, replace=False)]]
                plane = (a - b) / np.linalg.norm(a - b)
                side = points[rows] @ plane
                cut = float(np.median(side))
                above = side > cut
                if 0 < above.sum() < len(rows):
                    node = len(planes)
                    planes.append(plane)
                    cuts.append(cut)
                    children.append([0, 0])
                    children[node] = [grow(rows[~above]), grow(rows[above])]
                    return node
            self.leaves += 1
            return -self.leaves

        self.roots = [grow(np.arange(len(points))) for _ in range(trees)]
        # A last plane that nothing asks for keeps the arrays two-dimensional.
        self.planes = np.array([*planes, np.zeros(points.shape[1])], np.float32)
        self.cuts = np.array([*cuts, 0], np.float32)
        self.children = np.array([*children, [0, 0]])

    def margins(self, points: np.ndarray) -> np.ndarray:
        return points.astype(np.float32) @ self.planes.T - self.cuts

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point in every tree."""
        side = (self.margins(points) > 0).astype(np.int8)
        row = np.arange(len(points))[:, None]
        at = np.tile(np.array(self.roots), (len(points), 1))
        while (at >= 0).any():
            node = np.maximum(at, 0)
            at = np.where(at >= 0, self.children[node, side[row, node]], at)
        return -at - 1

    def leaves_to_visit(self, query: np.ndarray, count: int) -> list[int]:
        """Leaves by one queue over all trees, the smallest missed margin first."""
        margins, children = self.margins(query[None, :])[0].tolist(), self.children
        queue, found = [(0.0, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(found) < count:
            missed, node = heapq.heappop(queue)
            while node >= 0:
                below, above = children[node].tolist()
                near, far = (above, below) if margins[node] > 0 else (below, above)
                heapq.heappush(queue, (max(missed, abs(margins[node])), far))
                node = near
            found.append(-node - 1)
        return found


def _points(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    points = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _few_of_equal(keys: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` smallest distinct ids of each key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
    order, keys = order[fresh], keys[fresh]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    rank = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return order[rank < count]


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` nearest of each query, ties to the smaller id, repeats once."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    fresh = np.append(True, (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1]))[:len(query)]
    query, score, ids = query[fresh], score[fresh], ids[fresh]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < count], score[rank < count], ids[rank < count]


def _compare(forest: Forest, asked: np.ndarray, own: np.ndarray, visits: list[np.ndarray], points: np.ndarray,
             ids: np.ndarray, nearest: int) -> tuple[np.ndarray, ...]:
    """(query, score, id) of the nearest ``points`` that share a visited leaf with a query.

    ``visits`` has, for each leaf, the queries that visit it.
    """
    places = forest.leaves_of(points).ravel()
    order = np.argsort(places, kind="stable")
    leaves, starts = np.unique(places[order], return_index=True)
    members = np.split(order // len(forest.roots), starts[1:])
    scores = np.full((len(asked), len(points)), -np.inf)
    for leaf, inside in zip(leaves, members, strict=True):
        if len(visitors := visits[leaf]):
            scores[visitors[:, None], inside] = asked[visitors] @ points[inside].T
    scores[own[:, None] == ids] = -np.inf
    least = np.partition(scores, -nearest, axis=1)[:, -nearest] if len(points) > nearest else np.full(len(asked), -np.inf)
    query, place = np.nonzero((scores >= least[:, None] - 1e-12) & (scores > -np.inf))
    # Summed row by row, equal vectors get equal scores whatever stands beside them.
    return _best(query, (points[place] * asked[query]).sum(axis=1), ids[place], nearest)


def _answers(vectors: DataFrame, forest: Forest, queries: pa.Table, nearest: int) -> DataFrame:
    """For one block of queries, the nearest vectors that each task finds."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        (forest, _points(queries["vector"].combine_chunks()), queries["vec_id"].to_numpy()))

    def read(batches):
        forest, asked, own = shared.value
        slices = []
        for start in range(0, len(asked), QUERY_SLICE):
            part = asked[start:start + QUERY_SLICE]
            pairs = np.array([(leaf, k) for k, q in enumerate(part) for leaf in forest.leaves_to_visit(q, VISITED_LEAVES)])
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            visits = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, forest.leaves)))
            slices.append((start, part, own[start:start + QUERY_SLICE], visits))
        found = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_SLICE):
                rows = batch.slice(at, VECTOR_SLICE)
                ids = rows["vec_id"].to_numpy()
                few = _few_of_equal(rows["_key1"].to_numpy(), ids, nearest + 1)
                points, ids = _points(rows["vector"])[few], ids[few]
                for start, part, own_ids, visits in slices:
                    query, score, near = _compare(forest, part, own_ids, visits, points, ids, nearest)
                    found = tuple(map(np.append, found, (query + start, score, near)))
                found = _best(*found, nearest)
        yield pa.RecordBatch.from_arrays([pa.array(own[found[0]]), pa.array(found[2]), pa.array(found[1])],
                                         names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(read, "query_id long, vec_id long, score double")


def _search_equally_long(good: DataFrame, is_query, width: int, nearest: int) -> DataFrame:
    """What each task finds for the queries of this length among the vectors of this length."""
    good = good.where(F.size("vector") == width)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = _points(sample["vector"].combine_chunks())
    forest = Forest(np.unique(points, axis=0), TREES, LEAF_ROWS, np.random.default_rng(5))

    good = good.select("vec_id", "vector", row_keys("vector")[0])
    queries = saved(good.where(is_query).distinct(), "vector-queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = good.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id", "_key1"), F.lit(blocks)) == block).toArrow()
        if asked.num_rows:
            found = found.unionByName(_answers(good, forest, asked, nearest))
    return found


def search(vectors: DataFrame, is_query, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them. The score is the cosine in double precision, ties go to the smaller
    vec_id. Vectors are compared with those of their own length. Rows without an
    id, and vectors that are null, empty, zero or hold null or non-finite numbers
    take no part. Repeated rows count once. Other columns are ignored.
    """
    v, infinite = F.col("vector"), float("inf")
    # Looking for a number that isn't there gives null, not false, if the vector holds a null.
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.array_max(v) < infinite) & (F.array_min(v) > -infinite)
        & ((F.array_max(v) != 0) | (F.array_min(v) != 0)) & F.array_contains(v, float("nan")).isNotNull())
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for row in good.where(is_query).select(F.size("vector").alias("width")).distinct().orderBy("width").collect():
        found = found.unionByName(_search_equally_long(good, is_query, row.width, nearest))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
