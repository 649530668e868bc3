"""Nearest neighbours by inner product, with vantage-point trees.

Inner products become distances by one more coordinate that gives all vectors one length, so
the triangle inequality holds: a branch whose points are all between two distances from its vantage
point can't hold a point closer to the query than the gap to that range. A branch goes when `relax`
times this gap exceeds the distance of the k-th neighbour found. With relax = 1 the result is
exact; more prunes earlier and may miss some.

Vectors are spread over shards of bounded size, each with a tree of its own; queries come in blocks
of bounded size, and each block meets each shard in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 16_384
BLOCK = 4_096
LEAF = 256
RELAX = 4.0


class VantageTree:
    """A tree over the rows of `points`; its leaves are matrices that are scanned by product."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        norms = np.einsum("ij,ij->i", points, points)
        self.plain = points
        self.reach = float(norms.max(initial=0.0))
        self.points = np.column_stack([points, np.sqrt(np.maximum(self.reach - norms, 0))])
        self.leaf = leaf
        self.draw = np.random.default_rng(11)
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        # Of a few candidates, the vantage point whose distances differ most parts best.
        among = self.points[rows[:: max(1, len(rows) // 200)]]
        tried = self.draw.choice(rows, 5)
        spread = [np.sqrt(np.maximum(((among - self.points[t]) ** 2).sum(axis=1), 0)).std() for t in tried]
        vantage = self.points[tried[int(np.argmax(spread))]]
        far = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        near, other = order[:half], order[half:]
        return vantage, (far[near[0]], far[near[-1]], self._build(rows[near])), (far[other[0]], far[other[-1]], self._build(rows[other]))

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) that hold the k largest products found for each query, and their ties."""
        norms = np.einsum("ij,ij->i", queries, queries)
        best = np.full((len(queries), k), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                score = queries[active] @ self.plain[node].T
                q, r = np.nonzero(score >= best[active, :1] - 1e-9)
                found.append((active[q], node[r], score[q, r]))
                both = np.concatenate([best[active], score], axis=1)
                best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]  # the k-th largest comes first
                return
            vantage, near, other = node
            away = np.sqrt(np.maximum(norms[active] + vantage @ vantage - 2 * queries[active] @ vantage[:-1], 0))
            first = away < (near[1] + other[0]) / 2
            for (low, high, child), nearer in ((near, first), (other, ~first), (near, ~first), (other, first)):
                some, off = active[nearer], away[nearer]
                gap = np.maximum(np.maximum(low - off, off - high), 0)
                kth = np.sqrt(np.maximum(norms[some] + self.reach - 2 * best[some, 0], 0))
                some = some[relax * gap <= kth + 1e-9]
                if len(some):
                    visit(child, some)

        if len(queries):
            visit(self.root, np.arange(len(queries)))
        if not found:
            return np.zeros(0, int), np.zeros(0, int)
        query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
        keep = score >= best[query, 0] - 1e-9
        return query[keep], row[keep]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column.to_pandas()])


def _searched(k: int, relax: float):
    def run(points: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        if not (points.num_rows and asked.num_rows):
            return pa.table({n: pa.array([], t) for n, t in out.items()})
        x, q = _matrix(points.column("vector")), _matrix(asked.column("vector"))
        ids, query_ids = points.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
        query, row = VantageTree(x).search(q, k + 1, relax)  # one more, for the query itself
        other = ids[row] != query_ids[query]
        query, row = query[other], row[other]
        score = np.concatenate([np.einsum("ij,ij->i", q[query[a : a + 65536]], x[row[a : a + 65536]]) for a in range(0, max(len(query), 1), 65536)])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        return pa.table([pa.array(query_ids[query[top]]), pa.array(ids[row[top]]), pa.array(score[top])], names=list(out))

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20, relax: float = RELAX, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The k nearest other vectors of each row that `queries` (a condition) selects.

    `vectors` has vec_id (long) and embedding (array of numbers); nearness is the inner product in double
    precision. Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Vectors that are null, empty, zero or hold a null or a number that is not finite take no part;
    vectors of different lengths never meet. A vector that occurs in many rows is searched
    through its k + 1 smallest ids, which are all that can be returned. Of rows with equal vec_id and vector
    one counts. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(F.col("vec_id").isNotNull() & ~wrong & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("width", F.size("vector"))
    asked = usable.filter(queries).withColumnRenamed("vec_id", "query_id").dropDuplicates()
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = usable.dropDuplicates().withColumn("copy", copy).filter(F.col("copy") <= k + 1)
    shards = max(1, -(-usable.count() // shard))
    blocks = max(1, -(-asked.count() // block))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
    cell = ["width", "shard", "block"]
    found = points.select(*cell, "vec_id", "vector").groupBy(*cell).cogroup(asked.select(*cell, "query_id", "vector").groupBy(*cell)).applyInArrow(_searched(k, relax), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
