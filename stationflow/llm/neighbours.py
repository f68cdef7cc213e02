"""Nearest neighbours by cosine, with a vantage-point tree for each shard of the vectors.

A tree node holds a vantage point and the median distance of its vectors from it.
By the triangle inequality, a query whose distance from the vantage point lies
further from that median than its nearest neighbours so far need not visit the far
side.  ``slack`` scales that reach: at 1 the search is exact, below 1 it prunes more.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.vectors import matrix, unit, usable_vectors

SHARD, QUERY_BLOCK, LEAF = 8192, 4096, 256
FOUND = "query_id long, vec_id long, score double"


class Node(NamedTuple):
    """Vectors nearer to ``point`` than ``median`` lie inside, the others outside."""
    rows: np.ndarray
    point: np.ndarray | None = None
    median: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b)))


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over some rows of unit vectors; rows that are all alike stay in one leaf."""
    if len(rows) <= LEAF:
        return Node(rows)
    point = vectors[rows[len(rows) // 2]]
    far = _distance(vectors[rows], point)
    median = float(np.median(far))
    near = far < median
    if not near.any():
        return Node(rows)
    return Node(rows, point, median, build_tree(vectors, rows[near]),
                build_tree(vectors, rows[~near]))


class Search:
    """The ``k`` nearest vectors of each query, among those of the trees visited so far."""

    def __init__(self, vectors, ids, queries, query_ids, k, slack):
        self.vectors, self.ids, self.queries, self.query_ids = vectors, ids, queries, query_ids
        self.k, self.slack = k, slack
        self.rows = np.full((len(queries), k), -1)
        self.cosine = np.full((len(queries), k), -np.inf)

    def _reach(self, active: np.ndarray) -> np.ndarray:
        return self.slack * np.sqrt(np.maximum(0.0, 2 - 2 * self.cosine[active, -1])) + 1e-9

    def visit(self, node: Node, active: np.ndarray) -> None:
        """Look through a node for the queries ``active``, the likelier side first."""
        if not len(active):
            return
        if node.point is None:
            self._compare(node.rows, active)
            return
        gap = _distance(self.queries[active], node.point) - node.median
        within = gap < 0
        for side, near in ((node.inside, within), (node.outside, ~within)):
            self.visit(side, active[near])
        for side, near in ((node.outside, within), (node.inside, ~within)):
            left = active[near]
            self.visit(side, left[np.abs(gap[near]) <= self._reach(left)])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        # Rounding makes equal vectors tie whatever the order of summation.
        cosine = np.round(self.queries[active] @ self.vectors[rows].T, 12)
        cosine[self.query_ids[active, None] == self.ids[rows]] = -np.inf
        better = (cosine >= self.cosine[active, -1:]).any(axis=1)
        active, cosine = active[better], cosine[better]
        all_rows = np.concatenate([self.rows[active], np.broadcast_to(rows, cosine.shape)], axis=1)
        all_cosine = np.concatenate([self.cosine[active], cosine], axis=1)
        best = np.lexsort((self.ids[all_rows], -all_cosine), axis=1)[:, :self.k]
        self.rows[active] = np.take_along_axis(all_rows, best, axis=1)
        self.cosine[active] = np.take_along_axis(all_cosine, best, axis=1)


def _search_shard(k: int, slack: float):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not (vectors.num_rows and queries.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        x, q = unit(matrix(vectors["vector"])), unit(matrix(queries["vector"]))
        found = Search(x, ids, q, query_ids, k, slack)
        found.visit(build_tree(x, np.arange(len(x))), np.arange(len(q)))
        at, place = np.nonzero(np.isfinite(found.cosine))
        rows = found.rows[at, place]
        return pa.table({"query_id": query_ids[at], "vec_id": ids[rows],
                         "score": (q[at] * x[rows]).sum(axis=1)})
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, slack: float = 0.8) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's neighbours.

    Both tables need ``vec_id`` and ``embedding``.  The score is the cosine in double
    precision; ties go to the smaller id; a query's own id is no neighbour of it.
    Vectors that are null, all zero, or hold a null or non-finite part take no part,
    nor do vectors of another length.  A query with fewer than ``k`` candidates gets
    them all.  Of rows with one id, that with the smallest vector counts.

    Vectors are dealt into shards and queries into blocks by hash, and every block
    is searched in every shard, so a task holds one of each whatever the table's size.
    """
    both = [usable_vectors(t) for t in (vectors, queries)]
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    own = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = both[0].select("*", F.size("vector").alias("size"), own(shards, 1).alias("shard"),
                            every(blocks).alias("block"))
    asked = both[1].select("*", F.size("vector").alias("size"), every(shards).alias("shard"),
                           own(blocks, 2).alias("block"))
    keys = ["size", "shard", "block"]
    found = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)) \
        .applyInArrow(_search_shard(k, slack), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
