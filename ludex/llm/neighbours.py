"""Nearest neighbours by inner product with a vantage-point tree for each shard of the vectors.

The largest inner product is the smallest Euclidean distance once every vector gets one more component that brings
it to the length of the longest. In that metric each tree splits its shard by the distance to a vantage point, and
a search leaves out a side that the triangle inequality puts beyond the neighbours found so far. A factor over one
leaves out more than that, at the price of some neighbours; factor one is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard and of a leaf, queries that meet a shard in one task, and those of them that search together.
SHARD, LEAF, PART, BLOCK = 8_192, 256, 16_384, 2_048


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The distinct rows (id, vector) whose vector has a length other than zero and only finite components."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard: int = SHARD, part: int = PART) -> DataFrame:
    """Return query_id, rank, vec_id and score for the `k` largest inner products of each query.

    Both tables come from `usable`. A vector with the query's own id is no neighbour; ties go to the smaller id; only
    vectors of the query's dimension count. Vectors are dealt into shards, and queries into parts, by a hash of the
    id, so that copies of one vector spread over all. Every part meets every shard in a task of its own, which holds
    about `shard` vectors and `part` queries however large the tables are, and grows one tree for all of them. Only
    `k` rows a query and shard move on.
    """
    shards, parts = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, shard), (queries, part)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["size", "shard", "part"]
    searched = vectors.select(F.size("vector").alias("size"), dealt(shards).alias("shard"), each(parts).alias("part"), "id", "vector")
    asked = queries.select(F.size("vector").alias("size"), each(shards).alias("shard"), dealt(parts).alias("part"), "id", "vector")
    found = searched.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(_search(k, factor), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class VantagePointTree:
    """A tree over the rows of a matrix, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - squares))])
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        # The row farthest from the first one is a better vantage point than one in the middle.
        vantage = self.points[rows[np.argmax(((self.points[rows] - self.points[rows[0]]) ** 2).sum(axis=1))]]
        apart = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        order = np.argsort(apart, kind="stable")
        half = len(rows) // 2
        inner, outer = order[:half], order[half:]
        return vantage, apart[inner[-1]], apart[outer[0]], self._grow(rows[inner]), self._grow(rows[outer])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, id, inner product) of at least the `k` nearest rows of every query, if there are so many."""
        best = np.full((len(ids), k), -np.inf)
        squares = np.einsum("ij,ij->i", queries, queries)
        padded = np.column_stack([queries, np.zeros(len(queries))])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def open_(who: np.ndarray, gap: np.ndarray) -> np.ndarray:
            """Those whose k-th neighbour so far is farther off than what lies behind the gap."""
            reach = np.sqrt(np.maximum(0, squares[who] + self.longest - 2 * best[who, 0]))
            return who[gap * factor <= reach + 1e-9]

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                scores = np.einsum("ad,ld->al", queries[who], self.vectors[node[0]])
                scores[self.ids[node[0]] == ids[who][:, None]] = -np.inf
                q, x = np.nonzero((scores >= best[who, :1]) & (scores > -np.inf))
                found.append((who[q], node[0][x], scores[q, x]))
                both = np.concatenate([best[who], scores], axis=1)
                best[who] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
                return
            vantage, inner, outer, near, far = node
            apart = np.sqrt(((padded[who] - vantage) ** 2).sum(axis=1))
            inside = apart <= (inner + outer) / 2
            gap_in, gap_out = np.maximum(0, apart - inner), np.maximum(0, outer - apart)
            visit(near, who[inside])
            visit(far, who[~inside])
            visit(far, open_(who[inside], gap_out[inside]))
            visit(near, open_(who[~inside], gap_in[~inside]))

        visit(self.root, np.arange(len(ids)))
        q, x, score = (np.concatenate([f[i] for f in found]) for i in range(3))
        kept = score >= best[q, 0]
        return ids[q[kept]], self.ids[x[kept]], score[kept]


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors."""
    ids = rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]


def _search(k: int, factor: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(queries):
            tree, (ids, vectors) = VantagePointTree(*_matrix(shard)), _matrix(queries)
            for at in range(0, len(ids), BLOCK):
                query, vec, score = tree.search(ids[at : at + BLOCK], vectors[at : at + BLOCK], k, factor)
                order = np.lexsort((vec, -score, query))
                query, vec, score = query[order], vec[order], score[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((query[kept], vec[kept], score[kept]))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])

    return search
