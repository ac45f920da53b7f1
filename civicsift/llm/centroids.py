"""Centroid clustering of integer vectors with exact assignments.

Every vector finds its nearest centroid by equal-average equal-variance search.  Centroids are
sorted by the mean of their components, and the search goes outward from the vector's own
mean.  Means and deviations bound the distance from below, so most candidates are rejected
without looking at their components; the rest are compared exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import written

_LIMIT = 1 << 29  # sums of absolute components stay below it, so all arithmetic fits a long
_FAR = (1 << 31) - 1


def _deviation(vectors: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Number of components times their standard deviation, rounded down."""
    return np.sqrt(vectors.shape[1] * (vectors ** 2).sum(axis=1) - total ** 2).astype(np.int64)


class Centroids:
    """Centroids in the order of their means, ready for searches."""

    def __init__(self, centroids: np.ndarray):
        total = centroids.sum(axis=1)
        self.number = np.argsort(total, kind="stable")
        self.vectors, self.total = centroids[self.number], total[self.number]
        self.deviation = _deviation(self.vectors, self.total)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and its squared distance, ties to smaller numbers."""
        rows, dims = vectors.shape
        total = vectors.sum(axis=1)
        deviation = _deviation(vectors, total)
        best = np.full(rows, (1 << 61) // dims)
        number = np.full(rows, len(self.number))
        right = np.searchsorted(self.total, total)
        left = right - 1
        active = np.arange(rows)
        while len(active):
            low, high, mine = left[active], right[active], total[active]
            below = np.where(low >= 0, mine - self.total[low], _FAR)
            above = np.where(high < len(self.total), self.total[np.minimum(high, len(self.total) - 1)] - mine, _FAR)
            gap = np.minimum(below, above)
            # A squared distance times the number of components is at least the squared
            # difference of the sums.  All centroids further out differ by more.
            open_ = gap ** 2 <= dims * best[active]
            active, gap, down = active[open_], gap[open_], (below <= above)[open_]
            candidate = np.where(down, low[open_], high[open_])
            left[active[down]] -= 1
            right[active[~down]] += 1
            # The squared difference of the deviations adds to it; two less allows for rounding.
            spread = np.maximum(np.abs(deviation[active] - self.deviation[candidate]) - 2, 0)
            near = gap ** 2 + spread ** 2 <= dims * best[active]
            row, candidate = active[near], candidate[near]
            distance = ((vectors[row] - self.vectors[candidate]) ** 2).sum(axis=1)
            name = self.number[candidate]
            better = (distance < best[row]) | ((distance == best[row]) & (name < number[row]))
            best[row[better]], number[row[better]] = distance[better], name[better]
        return number, best


def _matrix(components: np.ndarray, dims: int) -> np.ndarray:
    """Vectors as rows; components that are too large for exact sums are refused."""
    if np.abs(components).max(initial=0) > _LIMIT // dims:
        raise ValueError(f"components beyond {_LIMIT // dims} after scaling: squared distances would not fit a long")
    return components.reshape(-1, dims)


def _vectors(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return _matrix(batch.column(1).flatten().to_numpy(zero_copy_only=False), dims)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """For every centroid with vectors: their number, then the sums of their components."""
    search, dims = Centroids(centroids), centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dims + 1), np.int64)
        for batch in batches:
            matrix = _vectors(batch, dims)
            cluster, _ = search.nearest(matrix)
            order = np.argsort(cluster, kind="stable")
            first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            if len(order):
                held = cluster[order[first]]
                sums[held, 1:] += np.add.reduceat(matrix[order], first, axis=0)
                sums[held, 0] += np.bincount(cluster, minlength=len(sums))[held]
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(len(sums)), pa.int32()),
                                          "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(add, "cluster int, sums array<long>")
    totals = (parts.select("cluster", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place")
              .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).groupBy("cluster")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))), lambda p: p["value"]).alias("sums")))
    return {r.cluster: [int(x) for x in r.sums] for r in totals.collect() if r.sums[0]}  # a row per centroid


def cluster(vectors: DataFrame, folder: str, k: int = 8, rounds: int = 10, dims: int = 64, scale: float = 1024.0,
            seed: str = "3") -> tuple[DataFrame, DataFrame]:
    """Cluster vectors around ``k`` centroids: (assignments, centroids).

    Rows hold an integer id and an array of numbers, in this order.  Components count as
    ``floor(scale * x)``.  The first centroids are the vectors with the smallest SHA-256 of
    ``{seed}:{id}``.  Each round assigns every vector to its nearest centroid by squared
    distance, ties to the smaller number, and moves each centroid to the componentwise floor
    of the mean of its vectors; one without vectors stays.  Assignments hold vec_id, cluster
    and distance; centroids hold cluster, centroid and inertia (the distances of its vectors
    added up).

    * Vectors that are null, have another number of components than ``dims`` or hold a null
      or non-finite one take no part.  Without any usable vector both tables are empty.
    * Repeated rows count as often as they occur.  Rows without an id never start a centroid.
    * With fewer usable vectors than ``k`` there are as many centroids as vectors.
    * Components so large that distances would not fit a long raise an error.

    Tasks return sums only, so what reaches the driver grows with ``k`` and ``dims`` alone.
    The usable vectors are written once under ``folder`` and read in every round."""
    spark = vectors.sparkSession
    value = F.col("v")
    usable = (F.size(value) == dims) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = written(vectors.select(F.col(vectors.columns[0]).cast("long").alias("vec_id"),
                                   F.col(vectors.columns[1]).cast("array<double>").alias("v"))
                    .where(value.isNotNull() & usable)
                    .select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("v")), f"{folder}/vectors")
    order: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = whole.where("vec_id is not null").orderBy(order, "v").limit(k).select("v").collect()
    if not starts:
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>, inertia long"))
    centroids = _matrix(np.array([r.v for r in starts], np.int64), dims)
    for _ in range(rounds):
        moved = centroids.copy()
        for number, (count, *sums) in _sums(whole, centroids).items():
            moved[number] = [total // count for total in sums]
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    search = Centroids(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = search.nearest(_vectors(batch, dims))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = written(whole.mapInArrow(assign, "vec_id long, cluster int, distance long"), f"{folder}/assigned")
    inertia = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return assigned, spark.createDataFrame([(n, c.tolist(), inertia.get(n, 0)) for n, c in enumerate(centroids)],
                                           "cluster int, centroid array<long>, inertia long")
