"""Approximate nearest neighbours with a robustly pruned graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

# Vectors per shard: a task holds one shard and its graph.
SHARD_ROWS = 8192
DEGREE = 32
BEAM = 64
# An edge is dropped if another edge's end is nearer to its end by this factor.
RELAXATION = 1.2
POINTS_PER_STEP = 256
# Vertices whose edges a search follows at once.
EXPANDED = 4


class PrunedGraph:
    """A directed graph over vectors in which greedy search finds near neighbours."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM):
        self.vectors = vectors.astype(np.float32)
        self.squares = np.einsum("nd,nd->n", self.vectors, self.vectors)
        n = len(vectors)
        self.degree, self.beam = degree, beam
        random = np.random.default_rng(n)
        self.edges = random.integers(0, n, (n, degree))
        middle = self.vectors.mean(axis=0)
        self.start = int(np.argmin(self.squares - 2 * self.vectors @ middle))
        for relaxation in (1.0, RELAXATION):
            order = random.permutation(n)
            for i in range(0, n, POINTS_PER_STEP):
                self.connect(order[i:i + POINTS_PER_STEP], relaxation)

    def distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Squared distances from each point (a vector) to its own row of vertices."""
        ends = self.vectors[others]
        return np.maximum(self.squares[others] - 2 * np.einsum("qkd,qd->qk", ends, points)
                          + np.einsum("qd,qd->q", points, points)[:, None], 0)

    def search(self, points: np.ndarray) -> np.ndarray:
        """Beam search for all points together: the nearest vertices found for each, nearest first.

        Places of a beam that were never filled hold -1.
        """
        rows, n = np.arange(len(points))[:, None], len(self.vectors)
        points = points.astype(np.float32)
        found = np.full((len(points), self.beam), -1)
        found[:, 0] = self.start
        away = np.full(found.shape, np.inf, np.float32)
        away[:, :1] = self.distances(points, found[:, :1])
        open_ = found >= 0
        seen = np.zeros((len(points), n + 1), bool)
        seen[:, [self.start, n]] = True
        while open_.any():
            pick = np.argsort(np.where(open_, away, np.inf), axis=1, kind="stable")[:, :EXPANDED]
            live = np.take_along_axis(open_, pick, axis=1)
            np.put_along_axis(open_, pick, False, axis=1)
            ends = self.edges[np.take_along_axis(found, pick, axis=1)]
            ends = np.where(live[:, :, None], ends, n).reshape(len(points), -1)
            ends.sort(axis=1)
            ends[:, 1:][ends[:, 1:] == ends[:, :-1]] = n
            ends[seen[rows, ends]] = n
            seen[rows, ends] = True
            new = ends < n
            near = np.where(new, self.distances(points, np.where(new, ends, 0)), np.inf)
            all_away = np.concatenate((away, near), axis=1)
            best = np.argsort(all_away, axis=1, kind="stable")[:, :self.beam]
            away = np.take_along_axis(all_away, best, axis=1)
            found = np.take_along_axis(np.concatenate((found, np.where(new, ends, -1)), axis=1), best, axis=1)
            open_ = np.take_along_axis(np.concatenate((open_, new), axis=1), best, axis=1)
        return found

    def prune(self, vertices: np.ndarray, others: np.ndarray, relaxation: float) -> np.ndarray:
        """Choose up to ``degree`` edges for each vertex: nearest first, leaving out ends close to one chosen before."""
        others = np.sort(others, axis=1)
        others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
        others[others == vertices[:, None]] = -1
        safe = np.where(others >= 0, others, 0)
        away = np.where(others >= 0, self.distances(self.vectors[vertices], safe), np.inf)
        order = np.argsort(away, axis=1, kind="stable")[:, :2 * self.beam]
        safe, away = np.take_along_axis(safe, order, axis=1), np.take_along_axis(away, order, axis=1)
        ends = self.vectors[safe]
        squares = self.squares[safe]
        between = squares[:, :, None] + squares[:, None, :] - 2 * ends @ ends.transpose(0, 2, 1)
        left, rows = np.isfinite(away), np.arange(len(vertices))
        chosen = np.repeat(vertices[:, None], self.degree, axis=1)
        for i in range(self.degree):
            first = left.argmax(axis=1)
            any_left = left[rows, first]
            if not any_left.any():
                break
            chosen[any_left, i] = safe[rows, first][any_left]
            left &= relaxation ** 2 * between[rows, first] > away
            left[rows, first] = False
        return chosen

    def connect(self, vertices: np.ndarray, relaxation: float) -> None:
        """Give the vertices new edges from what a search for them meets, and the ends an edge back."""
        met = np.concatenate((self.search(self.vectors[vertices]), self.edges[vertices]), axis=1)
        self.edges[vertices] = self.prune(vertices, met, relaxation)
        ends, starts = self.edges[vertices].ravel(), np.repeat(vertices, self.degree)
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        targets, first, count = np.unique(ends, return_index=True, return_counts=True)
        for i in range(0, len(targets), POINTS_PER_STEP):
            some, at, n = (x[i:i + POINTS_PER_STEP] for x in (targets, first, count))
            back = np.full((len(some), n.max()), -1)
            back[np.repeat(np.arange(len(some)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)] = starts[
                np.repeat(at, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            self.edges[some] = self.prune(some, np.concatenate((self.edges[some], back), axis=1), relaxation)


class Shard:
    """Vectors of one shard; equal ones share a vertex, which knows their smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
        # One id more than asked for, as the query itself may be among them.
        self.ids = [own[:k + 1] for own in np.split(ids, first[1:])]
        self.vectors, self.k = vectors[first], k
        self.graph = PrunedGraph(self.vectors)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for query, point, beam in zip(query_ids.tolist(), queries, self.graph.search(queries)):
            beam = beam[beam >= 0]
            away = np.sqrt(np.square(self.vectors[beam] - point).sum(axis=1))
            ids = np.concatenate([self.ids[b] for b in beam])
            away = np.repeat(away, [len(self.ids[b]) for b in beam])
            others = ids != query
            ids, away = ids[others], away[others]
            for i in np.lexsort((ids, away))[:self.k].tolist():
                yield query, int(ids[i]), float(away[i])


def _search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, each shard's vectors before its queries."""
    key, ids, vectors, shard = None, [], [], None
    for batch in batches:
        width, bucket, asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        column, found = batch.column(4), []
        changes = (np.diff(width) != 0) | (np.diff(bucket) != 0) | (np.diff(asks.astype(np.int8)) != 0)
        bounds = [0, *(np.flatnonzero(changes) + 1), len(width)]
        for a, b in zip(bounds, bounds[1:]):
            if (width[a], bucket[a]) != key:
                key, ids, vectors, shard = (width[a], bucket[a]), [], [], None
            part = column.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            if not asks[a]:
                ids.append(own[a:b])
                vectors.append(part)
                continue
            if shard is None and ids:
                shard = Shard(np.concatenate(ids), np.concatenate(vectors), k)
            for i in range(a, b if shard else a, POINTS_PER_STEP):
                j = min(i + POINTS_PER_STEP, b)
                found += shard.nearest(own[i:j], part[i - a:j - a])
        columns = list(zip(*found)) or [(), (), ()]
        yield record_batch(query_id=pa.array(columns[0], pa.int64()), vec_id=pa.array(columns[1], pa.int64()),
                           score=pa.array(columns[2], pa.float64()))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k nearest other rows of every row that ``is_query`` selects.

    ``is_query`` is a condition on vec_id. Nearness is Euclidean distance in double
    precision; ties go to the smaller id. Vectors are dealt to shards of bounded
    size by a hash of their id; every query searches the graph of each shard, and
    the best answers are merged. Rows with a null id, and vectors that are null,
    empty, zero or hold a null or non-finite value, take no part. Vectors are only
    compared with those of the same length. Of rows that repeat an id, the smallest
    vector counts. Other columns are ignored.
    """
    good = ("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
            "and exists(v, x -> x <> 0)")
    rows = stage_table(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where("vec_id is not null and v is not null").where(good)
        .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("width", F.size("v")), "vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    stored = rows.select("width", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"),
                         "vec_id", "v")
    asks = rows.where(is_query).select("width", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")), F.lit(True), "vec_id", "v")
    found = (
        stored.union(asks).repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "asks")
        .mapInArrow(lambda b: _search_shards(b, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
