"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A table cuts space into buckets by random projections, each divided into cells of equal width. Near vectors
mostly fall into the same cell or the next one, so a query visits its own bucket and then those that differ by
one cell in some projections, in the order in which they are expected to hold its neighbours. Candidates
of all tables are merged and ranked by their exact distance.

Queries are sent out in blocks of bounded size, and candidates are compared where they lie: no vector is
shuffled, and many equal or similar vectors stay spread over the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored
from quarry.llm.vectors import dimension, matrix
from quarry.llm.words import spread

TABLES = 8
PROJECTIONS = 12
#: Width of a cell, as a multiple of the usual distance of the last neighbour wanted.
WIDTH = 2.4
#: Cell width and number of probes are fitted on at most this many vectors, picked by a hash of their id.
SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 128
#: Share of true neighbours that must be found within the sample. In all rows neighbours are nearer and found more often.
RECALL = 0.95
#: Queries sent to the executors at a time.
QUERY_ROWS = 4096
#: Rows and queries compared in one go.
CHUNK_ROWS, CHUNK_QUERIES, CHUNK_PAIRS = 32768, 256, 200_000
SCHEMA = "query_id long, vec_id long, score double"


def probe_order(projections: int, probes: int) -> np.ndarray:
    """The steps of each probe, most promising first, for a query whose cell borders are sorted by distance.

    Column ``j`` stands for the step across the ``j``-th nearest of the ``2 * projections`` borders. The
    expected squares of these distances give the order, so it is the same for all queries.
    """
    m = projections
    j = np.arange(1, m + 1)
    near = j * (j + 1) / (4 * (m + 1) * (m + 2))
    far = (1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)))[::-1]
    cost = np.concatenate([near, far])
    found, heap = [()], [(cost[0], (0,))]
    while heap and len(found) < probes:
        total, steps = heapq.heappop(heap)
        # The two borders of one cell can't be crossed at once.
        if len({min(s, 2 * m - 1 - s) for s in steps}) == len(steps):
            found.append(steps)
        last = steps[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*steps[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*steps, last + 1)))
    order = np.zeros((len(found), 2 * m), np.uint64)
    for row, steps in zip(order, found):
        row[list(steps)] = 1
    return order


class Tables:
    """Hash tables of one cell width; ``probes`` buckets are visited in each."""

    def __init__(self, size: int, width: float, probes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(TABLES, size, PROJECTIONS)) / width
        self.shift = rng.uniform(size=(TABLES, 1, PROJECTIONS))
        self.code = rng.integers(1, 2**63, (TABLES, PROJECTIONS), dtype=np.uint64) | np.uint64(1)
        self.order = probe_order(PROJECTIONS, probes)

    def places(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each vector in a table, and where it lies within its cells."""
        at = vectors @ self.lines[table] + self.shift[table]
        cell = np.floor(at)
        return (cell.astype(np.int64).astype(np.uint64) * self.code[table]).sum(1, dtype=np.uint64), at - cell

    def probes(self, queries: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each query visits in a table, in order."""
        own, inside = self.places(queries, table)
        border = np.argsort(np.concatenate([inside, 1 - inside], 1), axis=1, kind="stable")
        step = np.concatenate([~self.code[table] + np.uint64(1), self.code[table]])
        return own[:, None] + step[border] @ self.order.T

    def candidates(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Which vectors lie in a bucket that a query visits: a row for each query."""
        met = np.zeros((len(queries), len(vectors)), bool)
        for table in range(TABLES):
            bucket = self.places(vectors, table)[0]
            order = np.argsort(bucket)
            known, first, many = np.unique(bucket[order], return_index=True, return_counts=True)
            wanted = self.probes(queries, table)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            query, probe = np.nonzero(known[at] == wanted)
            at = at[query, probe]
            met[np.repeat(query, many[at]), order[spread(first[at], many[at])]] = True
        return met


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of two matrices, row by row."""
    apart = a - b
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def fit_tables(rows: DataFrame, size: int, k: int, recall: float = RECALL) -> Tables | None:
    """Tables whose cell width and number of probes suit a sample of ``rows`` (vec_id, vector)."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    vectors = matrix(sample.column(1).combine_chunks(), size)[0] if sample.num_rows else np.empty((0, size))
    vectors = np.unique(vectors[(vectors != 0).any(1)], axis=0)
    if len(vectors) < 2:
        return None
    queries = vectors[np.random.default_rng(0).permutation(len(vectors))[:SAMPLE_QUERIES]]
    apart = np.stack([distances(vectors, q) for q in queries])
    near = np.argsort(apart, axis=1)[:, 1:k + 1]
    width = WIDTH * float(np.median(np.take_along_axis(apart, near[:, -1:], 1)))
    probes = 16
    while True:
        tables = Tables(size, width, probes)
        found = np.take_along_axis(tables.candidates(queries, vectors), near, 1).mean()
        if found >= recall or len(tables.order) < probes or probes >= 1 << 14:
            return tables
        probes *= 2


class Nearest:
    """The nearest vectors seen so far for each of some queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.score = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray, tables: Tables | None) -> None:
        """Compare the queries with their candidates among some vectors, or with all without ``tables``."""
        for a in range(0, len(self.ids), CHUNK_QUERIES):
            part = slice(a, a + CHUNK_QUERIES)
            met = self.ids[part, None] != ids
            if tables is not None:
                met &= tables.candidates(self.queries[part], vectors)
            query, row = np.nonzero(met)
            for b in range(0, len(query), CHUNK_PAIRS):
                self._merge(query[b:b + CHUNK_PAIRS] + a, row[b:b + CHUNK_PAIRS], ids, vectors)

    def _merge(self, query: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        score = distances(vectors[row], self.queries[query])
        near = score <= self.score[query, -1]
        which = np.unique(query[near])
        query = np.concatenate([query[near], np.repeat(which, self.k)])
        score = np.concatenate([score[near], self.score[which].ravel()])
        found = np.concatenate([ids[row[near]], self.found[which].ravel()])
        order = np.lexsort((found, score, query))
        query, score, found = query[order], score[order], found[order]
        best = np.searchsorted(query, which)[:, None] + np.arange(self.k)
        self.score[which], self.found[which] = score[best], found[best]

    def table(self) -> pa.RecordBatch:
        query, place = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.found[query, place]), pa.array(self.score[query, place])], names=["query_id", "vec_id", "score"])


def search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, tables: Tables | None, k: int) -> DataFrame:
    """The ``k`` nearest of ``rows`` (vec_id, vector) for each query: query_id, vec_id, score and rank."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, queries, tables))
    size = queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, tables = shared.value
        nearest, held, many = Nearest(ids, queries, k), [], 0
        for batch in batches:
            vectors, at = matrix(batch.column(1), size)
            real = (vectors != 0).any(1)
            held.append((batch.column(0).to_numpy()[at[real]], vectors[real]))
            many += len(held[-1][0])
            if many >= CHUNK_ROWS:
                nearest.add(*map(np.concatenate, zip(*held)), tables)
                held, many = [], 0
        if many:
            nearest.add(*map(np.concatenate, zip(*held)), tables)
        yield nearest.table()

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return rows.mapInArrow(run, SCHEMA).withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance: query_id, rank, vec_id and score.

    ``queries`` has the columns of ``rows``; a row is no neighbour of a query with its own id. About
    ``recall`` of the true neighbours are found; queries for which the tables give fewer than ``k`` are
    compared with all rows. Ties go to the smaller id. Vectors that are null or zero, hold null or
    non-finite entries or have an unusual length take no part; repeated rows count each, and of queries
    with one id the first vector in order counts. Other columns are ignored.
    """
    spark = rows.sparkSession
    size = dimension(rows, vector)
    rows = rows.select(F.col(key).cast("long").alias("vec_id"), vector)
    tables = fit_tables(rows, size, k, recall)
    wanted = stored(queries.select(F.col(key).cast("long").alias("vec_id"), vector), "queries")
    blocks = -(-wanted.count() // QUERY_ROWS)
    result = spark.createDataFrame([], SCHEMA + ", rank int")
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id", vector).toArrow()
        if not own.num_rows:
            continue
        vectors, at = matrix(own.column(1).combine_chunks(), size)
        real = (vectors != 0).any(1)
        ids, once = np.unique(own.column(0).to_numpy()[at[real]], return_index=True)
        vectors = vectors[real][once]
        found = stored(search(rows, ids, vectors, tables, k), "neighbours")
        full = found.where(F.col("rank") == k).select("query_id").toArrow()["query_id"].to_numpy()
        short = ~np.isin(ids, full)
        if short.any():
            rest = stored(search(rows, ids[short], vectors[short], None, k), "neighbours")
            found = found.join(F.broadcast(rest.select("query_id").distinct()), "query_id", "left_anti").unionByName(rest)
        result = result.unionByName(found)
    return result.select("query_id", "rank", "vec_id", "score")
