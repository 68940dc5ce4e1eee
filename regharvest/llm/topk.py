"""Exact search for the vectors of largest inner product, with ball trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regharvest.storage import materialize

#: Vectors of one shard, and queries that are compared with it at a time, at most (on average).
SHARD_ROWS = 1 << 16
QUERY_ROWS = 1 << 12
#: Small tables are cut into shards of so many vectors, for more tasks.
LEAST_SHARD_ROWS = 1 << 11
LEAF_ROWS = 128


class BallTree:
    """Vectors in nested balls. ``rows`` orders them so that every ball holds one range."""

    def __init__(self, points: np.ndarray):
        self.rows = np.arange(len(points))
        self.balls: list[tuple[np.ndarray, float, int, int, int, int]] = []  # centre, radius, from, to, children
        if len(points):
            self._build(points, 0, len(points))

    def _build(self, points: np.ndarray, a: int, b: int) -> int:
        inside = points[self.rows[a:b]]
        centre = inside.mean(0)
        away = np.sqrt(((inside - centre) ** 2).sum(1))
        at = len(self.balls)
        self.balls.append((centre, float(away.max()), a, b, 0, 0))
        if b - a > LEAF_ROWS and away.max() > 0:
            one = inside[away.argmax()]
            other = inside[((inside - one) ** 2).sum(1).argmax()]
            middle = (b - a) // 2
            self.rows[a:b] = self.rows[a:b][np.argpartition(inside @ (other - one), middle)]
            children = self._build(points, a, a + middle), self._build(points, a + middle, b)
            self.balls[at] = (*self.balls[at][:4], *children)
        return at


class Best:
    """The highest scores of each query so far; ties go to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.kth, self.n = k, floor.copy(), len(floor)
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        query, score, id_ = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, query))
        query = query[order]
        first = np.searchsorted(query, np.arange(self.n))
        rank = np.arange(len(query)) - first[query]
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[order][kept], id_[order][kept]
        full = np.flatnonzero(rank == self.k - 1)
        self.kth[query[full]] = np.maximum(self.kth[query[full]], score[order][full])


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int) -> Best:
    """Branch and bound for a block of queries at once.

    No vector of a ball scores higher than the centre's inner product plus the radius times the query's length. A ball is entered
    only with those queries whose k-th score so far it can still reach, the more promising half first.
    """
    tree, best = BallTree(points), Best(floor, k)
    length = np.sqrt((queries**2).sum(1))
    open_ = [(0, np.arange(len(queries)))] if len(points) else []
    while open_:
        at, active = open_.pop()
        centre, radius, a, b, left, right = tree.balls[at]
        slack = 0.5 + 1e-9 * np.abs(best.kth[active], where=np.isfinite(best.kth[active]), out=np.zeros(len(active)))
        active = active[queries[active] @ centre + radius * length[active] + slack >= best.kth[active]]
        if not len(active):
            continue
        if left:
            promise = [(queries[active] @ tree.balls[c][0]).mean() + tree.balls[c][1] * length[active].mean() for c in (left, right)]
            nearer, farther = (left, right) if promise[0] >= promise[1] else (right, left)
            open_ += [(farther, active), (nearer, active)]
            continue
        for a in range(a, b, 4 * LEAF_ROWS):  # a leaf of equal vectors may be large
            rows = tree.rows[a : min(a + 4 * LEAF_ROWS, b)]
            scores = queries[active] @ points[rows].T
            q, p = np.nonzero((scores >= best.kth[active][:, None]) & (ids[rows] != query_ids[active][:, None]))
            best.add(active[q], scores[q, p], ids[rows[p]])
    return best


def _valid(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every query, the ``k`` vectors of largest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are ignored. Ties go to the smaller
    ``vec_id``. A vector is no result for a query of its own ``vec_id``. Vectors that are null or hold a null, NaN or infinity
    take no part, nor do rows without an id; vectors of different length are never compared. Fewer than ``k`` candidates are all returned.
    Scores are exact as long as they are integers below 2^53.
    Equal rows of a table count once. Different vectors of one ``vec_id`` are queries, or results, of their own: each such query has its ranks from 1.

    The vectors are dealt into shards of bounded size, each searched with a ball tree. A query first visits one shard; the k-th score
    found there goes with it to the others, where it rules out most balls from the start.
    """
    tidy = lambda df: df.where(F.col("vec_id").isNotNull() & _valid("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("length")
    ).distinct()
    points, asked = materialize(tidy(vectors)), materialize(tidy(queries).withColumn("query", F.monotonically_increasing_id()))
    n, m = points.count(), asked.count()
    tasks = points.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n // SHARD_ROWS), min(2 * tasks, -(-n // LEAST_SHARD_ROWS)), 1)
    blocks = max(-(-m // QUERY_ROWS), 1)
    deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
        if not len(left) or not len(right):
            found = [*np.zeros((3, 0), np.int64), np.zeros(0)]
        else:
            ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            length = left["length"][0].as_py()
            best = search(
                matrix(left) if length else np.zeros((len(left), 0)), ids,
                matrix(right) if length else np.zeros((len(right), 0)), query_ids, right["floor"].to_numpy(), k,
            )
            found = [right["query"].to_numpy()[best.query], query_ids[best.query], best.id, best.score]
        return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), found, strict=True)))

    def visit(queries: DataFrame, where: Column) -> DataFrame:
        cell = ["length", "shard", "block"]
        held = points.withColumn("shard", deal(shards, 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        sent = queries.withColumn("block", deal(blocks, 2)).withColumn("shard", F.explode(where))
        return held.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInArrow(compare, "query long, query_id long, vec_id long, score double")

    home = deal(shards, 3)
    first = materialize(visit(asked.withColumn("floor", F.lit(float("-inf"))), F.array(home)))
    found = first
    if shards > 1:
        reached = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") >= k)
        known = asked.join(reached, "query", "left").select(
            "query", "vec_id", "embedding", "length", F.coalesce("kth", F.lit(float("-inf"))).alias("floor")
        )
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)
        found = first.unionByName(visit(known, others))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
