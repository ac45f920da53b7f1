"""Exact top-k search by inner product over integer vectors.

Columnar branch and bound: a batch of vectors is held dimension by dimension.
Scores build up one block of dimensions at a time, and after each block the pairs
whose score cannot reach the query's current k-th best any more are dropped.  What
the remaining dimensions can add is bounded by the product of both vectors'
remaining lengths (Cauchy-Schwarz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)
_NONE = -np.inf  # floor of a query that has fewer than k results so far


def _matrices(batch: pa.RecordBatch, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Usable vectors of a batch by dimension: ids, ``floor(scale * x)`` and row numbers."""
    ids, vectors = batch.column(0), batch.column(1)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    valid = ids.is_valid().to_numpy(zero_copy_only=False) & vectors.is_valid().to_numpy(zero_copy_only=False)
    out = {}
    for size in np.unique(sizes[valid]).astype(int):
        rows = np.flatnonzero(valid & (sizes == size))
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        matrix = np.floor(scale * flat.reshape(len(rows), size))
        usable = np.isfinite(matrix).all(axis=1)
        if usable.any():
            rows = rows[usable]
            out[int(size)] = ids.take(pa.array(rows)).to_numpy(zero_copy_only=False).astype(np.int64), matrix[usable], rows
    return out


def _remaining(matrix: np.ndarray, edges: list[int]) -> np.ndarray:
    """Length of each row's part from every edge to the end, one column per edge."""
    squares = matrix.astype(np.float64) ** 2
    return np.sqrt(np.stack([squares[:, e:].sum(axis=1) for e in edges], axis=1))


def _survivors(q: np.ndarray, v: np.ndarray, floor: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
    """Pairs (query row, vector row, exact score) that reach the query's ``floor``."""
    dims = q.shape[1]
    longest = [np.sqrt((m ** 2).sum(axis=1).max(initial=0)) for m in (q, v)]
    if longest[0] * longest[1] >= 2.0 ** 52:  # beyond exact doubles: whole numbers of any size
        ints = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (q, v)]
        exact = np.clip(ints[0] @ ints[1].T, _LONG.min, _LONG.max).astype(np.int64)
        rows, cols = np.nonzero(exact >= floor[:, None])
        return rows, cols, exact[rows, cols]
    edges = [*range(block, dims, block), dims]
    q_rest, v_rest = _remaining(q, edges) * 1.00001, _remaining(v, edges)
    kind = np.float32 if longest[0] * longest[1] < 2.0 ** 23 else np.float64
    q, columns = q.astype(kind), np.ascontiguousarray(v.T, dtype=kind)  # one row per dimension
    partial = np.zeros((len(q), columns.shape[1]), dtype=kind)
    rows = None
    start = 0
    for i, end in enumerate(edges):
        if rows is None:
            partial += q[:, start:end] @ columns[start:end]
            alive = partial >= (floor - 1)[:, None].astype(kind) - np.outer(q_rest[:, i], v_rest[:, i]).astype(kind)
            if end == dims or np.count_nonzero(alive) < 0.1 * alive.size:
                rows, cols = np.nonzero(alive)
                score = partial[rows, cols]
        else:
            for d in range(start, end):
                score = score + q[rows, d] * columns[d, cols]
            keep = score >= floor[rows] - 1 - q_rest[rows, i] * v_rest[cols, i]
            rows, cols, score = rows[keep], cols[keep], score[keep]
        start = end
    keep = score >= floor[rows]
    return rows[keep], cols[keep], np.rint(score[keep]).astype(np.int64)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of every query, ties to smaller ids, repeated rows once."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1]) | (score[1:] != score[:-1])
    query, vec, score = query[new], vec[new], score[new]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], vec[keep], score[keep]


class _Search:
    """Running k best results of one block of equally long query vectors.

    ``floor`` holds a score that each query's k-th best is known to reach."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.floor = np.full(len(ids), _NONE) if floor is None else floor.copy()
        self.best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, matrix: np.ndarray, block: int, rows_at_once: int = 512) -> None:
        found = [self.best]
        for lo in range(0, len(self.ids), rows_at_once):
            part = slice(lo, lo + rows_at_once)
            rows, cols, score = _survivors(self.matrix[part], matrix, self.floor[part], block)
            rows = rows + lo
            other = self.ids[rows] != ids[cols]
            # Only the k best of each part are held while the next one is searched.
            found.append(_best(rows[other], ids[cols[other]], score[other], self.k))
        self.best = query, _, score = _best(*map(np.concatenate, zip(*found)), self.k)
        full = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == self.k - 1)
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])


def _with_floors(queries: DataFrame, vectors: DataFrame, k: int, scale: float, block: int) -> DataFrame:
    """``queries`` with a score that each one's k-th best reaches among a few thousand vectors."""
    sample = vectors.sparkSession.sparkContext.broadcast(vectors.limit(4096).toArrow().combine_chunks())

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [_matrices(part, scale) for part in sample.value.to_batches()]
        for batch in batches:
            floor = np.full(batch.num_rows, _NONE)
            for dims, (ids, matrix, rows) in _matrices(batch, scale).items():
                found = _Search(ids, matrix, k)
                for others, other, _ in (part[dims] for part in seen if dims in part):
                    start, end = 0, 64  # growing steps: each meets the floors of those before
                    while start < len(others):
                        found.add(others[start:end], other[start:end], block)
                        start, end = end, end * 4
                floor[rows] = found.floor
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor)], names=["id", "v", "floor"])

    return queries.mapInArrow(look, "id long, v array<double>, floor double")


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 256.0,
           dims_per_block: int = 16, queries_per_pass: int = 65536) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries``.

    Both tables hold an integer id and an array of numbers, in this order; other
    columns are ignored.  Components count as ``floor(scale * x)``, the score is
    their inner product.  Returns query_id, rank (from 1), vec_id and score, best
    first, ties to the smaller id.

    * A row is never a result of the query with its own id.
    * Null ids, null vectors and vectors with a null or non-finite component take no
      part; vectors are compared only with vectors of the same length.
    * Rows that repeat an id and its score count once.
    * Scores outside the range of a long stand at its end.

    Queries travel to the tasks in passes of at most about ``queries_per_pass`` vectors,
    which bounds what is broadcast; every pass reads all of ``vectors``.  A first look
    at a few thousand vectors gives each query a score its k-th best must reach, so
    tasks return little more than the results.  All searching happens in tasks.
    """
    spark = vectors.sparkSession
    names = queries.columns[:2]
    queries = queries.select(F.col(names[0]).cast("long").alias("id"), F.col(names[1]).cast("array<double>").alias("v")) \
        .where("id is not null and v is not null")
    vectors = vectors.select(F.col(vectors.columns[0]).cast("long").alias("id"),
                             F.col(vectors.columns[1]).cast("array<double>").alias("v"))
    passes = -(-queries.count() // queries_per_pass)
    results = None
    for number in range(passes):
        block = queries if passes == 1 else queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast(_with_floors(block, vectors, k, scale, dims_per_block).toArrow())

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            running = {}
            for part in shared.value.combine_chunks().to_batches():
                floor = part.column(2).to_numpy()
                for dims, (ids, matrix, rows) in _matrices(part, scale).items():
                    running[dims] = _Search(ids, matrix, k, floor[rows])
            for batch in batches:
                for dims, (ids, matrix, _) in _matrices(batch, scale).items():
                    if dims in running:
                        running[dims].add(ids, matrix, dims_per_block)
            for s in running.values():
                query, vec, score = s.best
                yield pa.RecordBatch.from_arrays([pa.array(s.ids[query]), pa.array(vec), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

        found = vectors.mapInArrow(scan, RESULT)
        results = found if results is None else results.unionByName(found)
    if results is None:
        results = spark.createDataFrame([], RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (results.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
