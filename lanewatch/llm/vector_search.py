"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its
leaf.  A query visits leaves best bin first: a priority queue holds the open
branches by the inner product of their centre with the query.  The number of
leaves to visit widens until calibration queries, answered exactly over all
vectors, find the wanted share of their true neighbours.

Leaves and their visitors are cut into cells of bounded size, so a popular
leaf is searched by many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lanewatch.llm.scratch import Columns, Scratch, map_groups

FIT_ROWS = 20_000
LEAF_ROWS = 100
BRANCHES = 8
NEIGHBOURS = 20
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96
CELL_ROWS = 20_000
CELL_QUERIES = 5_000
_HITS = "query_id bigint, vec_id bigint, score double"


@dataclass
class KMeansTree:
    """Centres of all nodes, the children of each, and a leaf number where there are none."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray
    n_leaves: int

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at every level."""
        leaves, open_nodes = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            below = self.children[node]
            if not below:
                leaves[rows] = self.leaf[node]
            elif len(rows):
                nearest = _nearest(vectors[rows], self.centres[below])
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(below)]
        return leaves

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """Up to `most` leaves, the most promising branch first."""
        promise = -(self.centres @ query)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (promise[child], child))
            else:
                found.append(int(self.leaf[node]))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, leaf_rows: int = LEAF_ROWS) -> KMeansTree:
    rng = np.random.default_rng(11)
    centres, children, leaf = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])], [[]], [0]
    n_leaves, waiting = 0, [(0, sample)]
    while waiting:
        node, rows = waiting.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows[:0]
        if len(distinct) < 2:
            leaf[node], n_leaves = n_leaves, n_leaves + 1
            continue
        means = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(12):
            nearest = _nearest(rows, means)
            means = np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else means[i]
                              for i in range(len(means))])
        nearest = _nearest(rows, means)
        for i in np.unique(nearest):
            if (nearest == i).all():
                leaf[node], n_leaves = n_leaves, n_leaves + 1
                break
            children[node].append(len(centres))
            waiting.append((len(centres), rows[nearest == i]))
            centres.append(means[i])
            children.append([])
            leaf.append(-1)
    return KMeansTree(np.stack(centres), children, np.array(leaf), n_leaves)


def _matrix(column: pa.Array | np.ndarray) -> np.ndarray:
    vectors = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column
    return np.stack(vectors).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query, its own vector left out."""
    found = []
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ vectors.T
        rough[query_ids[start:start + 256, None] == vec_ids[None, :]] = -np.inf
        width = min(k, rough.shape[1])
        least = np.partition(rough, rough.shape[1] - width, axis=1)[:, rough.shape[1] - width]
        least -= 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(least), least, 0)))
        for i, cut in enumerate(least, start):
            at = np.flatnonzero((rough[i - start] >= cut) & np.isfinite(rough[i - start]))
            # Summed in one order wherever a vector lies, so equal vectors tie.
            score = (vectors[at] * queries[i]).sum(axis=1)
            at, score = (x[np.lexsort((vec_ids[at], -score))[:k]] for x in (at, score))
            found.append((np.full(len(at), query_ids[i]), vec_ids[at], score))
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return tuple(np.concatenate(parts) for parts in zip(empty, *found))


def _top(hits: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _exact(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """True neighbours of a few queries among all vectors, with the leaf of each."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _best(queries, query_ids, _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy(), k)
            best = found if best is None else tuple(np.concatenate(pair) for pair in zip(best, found))
            order = np.lexsort((best[1], -best[2], best[0]))
            place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
            best = tuple(column[order[place < k]] for column in best)
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query_id", "vec_id", "score"])

    return _top(vectors.select("vec_id", "embedding").mapInArrow(search, _HITS), k)


def _search_cell(k: int):
    def search(cell: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        asks = cell["is_query"].astype(bool)
        if asks.all() or not asks.any():
            return _best(np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), k)
        return _best(_matrix(cell["embedding"][asks]), cell["vec_id"][asks],
                     _matrix(cell["embedding"][~asks]), cell["vec_id"][~asks], k)
    return search


def usable_vectors(table: DataFrame) -> DataFrame:
    """`vec_id, embedding` (doubles) of the vectors that take part.

    Null and zero vectors, vectors with null or non-finite components and rows
    without an id do not; nor do vectors of another length than most.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")
                        .alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0))


def nearest_vectors(table: DataFrame, scratch: Scratch, every: int = 20, k: int = NEIGHBOURS,
                    target_recall: float = TARGET_RECALL, fit_rows: int = FIT_ROWS) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` nearest found of each query in `table` (vec_id, embedding).

    Queries are the vectors whose vec_id is divisible by `every`; all others but
    the query itself are candidates.  Nearness is the inner product in double
    precision, ties go to the smaller vec_id.  Rows repeating a vec_id count as
    one.  Other columns are ignored.
    """
    vectors = scratch.keep(usable_vectors(table))
    by_hash = F.xxhash64(F.lit("fit"), "vec_id")
    sample = vectors.orderBy(by_hash, "vec_id").limit(fit_rows).toArrow()
    tree = fit_tree(_matrix(sample["embedding"].combine_chunks()) if len(sample) else np.zeros((0, 1)))

    is_query = F.col("vec_id") % every == 0
    trial = vectors.where(is_query).orderBy(by_hash, "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    most = tree.n_leaves
    if len(trial):
        ids, queries = trial["vec_id"].to_numpy(), _matrix(trial["embedding"].combine_chunks())
        true = _exact(vectors, ids, queries, k).join(vectors, "vec_id").select("query_id", "embedding").toArrow()
        if len(true):
            rank = {int(i): {leaf: n for n, leaf in enumerate(tree.visits(q, tree.n_leaves), 1)}
                    for i, q in zip(ids, queries)}
            leaves = tree.assign(_matrix(true["embedding"].combine_chunks()))
            needed = np.sort([rank[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), leaves.tolist())])
            most = int(needed[min(len(needed) - 1, int(np.ceil(target_recall * len(needed))))])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix, ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
                visits = [tree.visits(v, most) if i % every == 0 else [] for i, v in zip(ids.tolist(), matrix)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("embedding"), pa.array(tree.assign(matrix)),
                     pa.array(visits, pa.list_(pa.int64()))], names=["vec_id", "embedding", "leaf", "visits"])

    filed = scratch.keep(vectors.mapInArrow(
        file, "vec_id bigint, embedding array<double>, leaf bigint, visits array<bigint>"))
    asked = filed.where(is_query).select("vec_id", "embedding", F.explode("visits").alias("leaf"))
    # One row per leaf, and the fitted sample bounds the leaves.
    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_ROWS).alias("row_parts")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("query_parts")), "leaf")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = filed.select("vec_id", "embedding", "leaf").join(F.broadcast(parts), "leaf").select(
        "vec_id", "embedding", "leaf", part("row_parts").alias("r"), spread("query_parts").alias("q"),
        F.lit(False).alias("is_query"))
    queries = asked.join(F.broadcast(parts), "leaf").select(
        "vec_id", "embedding", "leaf", spread("row_parts").alias("r"), part("query_parts").alias("q"),
        F.lit(True).alias("is_query"))
    cells = rows.union(queries).select("vec_id", "embedding", "is_query", F.xxhash64("leaf", "r", "q").alias("cell"))
    return _top(map_groups(cells, "cell", _search_cell(k), _HITS), k).select("query_id", "rank", "vec_id", "score")
