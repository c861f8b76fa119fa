"""Grouping vectors around centroids, with exact whole-number arithmetic.

Each round assigns every vector to its nearest centroid and moves every centroid to the
mean of its vectors. The nearest centroid is found by the threshold algorithm: for each
dimension the centroids are sorted by their value there, and the lists are walked outward
from the vector's own value, all dimensions in step. A centroid met in any list gets its
exact distance at once. One not met yet lies, in every dimension, at least as far away as the
list has been walked. When those distances add up to more than the best exact distance, no
unmet centroid can be nearer or tie, and the walk ends.

Tasks send one sum for each centroid and dimension, so what a round gathers depends on the
number of centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: Vectors walked together.
BLOCK_ROWS = 4096


def component_limit(dims: int) -> int:
    """Components below this have squared distances that fit a 64-bit number."""
    return 1 << ((62 - (dims - 1).bit_length()) // 2 - 1)


class SortedCentroids:
    """Centroids with one sorted list for each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        k, dims = centroids.shape
        # An end mark on each side keeps the walk inside the lists; marks are never nearest.
        far = np.full((1, dims), 4 * component_limit(dims), np.int64)
        values = np.take_along_axis(centroids, self.order, axis=0)
        self.values = np.concatenate([-far, values, far]).T.copy()
        self.numbers = np.concatenate([[[0] * dims], self.order, [[0] * dims]]).T.copy()
        self.row_start = np.arange(dims) * (k + 2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid number, squared distance) of each vector; ties go to the smaller number."""
        n, dims = vectors.shape
        k = len(self.centroids)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.zeros(n, np.int64)
        values, numbers = self.values.ravel(), self.numbers.ravel()
        right = np.empty((n, dims), np.int64)
        for d in range(dims):
            right[:, d] = np.searchsorted(self.values[d], vectors[:, d])
        right += self.row_start
        left = right - 1
        met = np.zeros((n, k), bool)
        live, x = np.arange(n), vectors
        for _ in range(k):
            below, above = x - values[left], values[right] - x
            down = below <= above
            found = numbers[np.where(down, left, right)]
            left -= down
            right += ~down
            new = np.zeros((len(live), k), bool)
            new[np.arange(len(live))[:, None], found] = True
            row, centroid = np.nonzero(new & ~met)
            met |= new
            gap = x[row] - self.centroids[centroid]
            exact = np.full((len(live), k), np.iinfo(np.int64).max)
            exact[row, centroid] = np.einsum("ij,ij->i", gap, gap)
            at = exact.argmin(axis=1)
            distance = exact[np.arange(len(live)), at]
            old, old_number = best[live], number[live]
            better = (distance < old) | ((distance == old) & (at < old_number))
            best[live] = np.where(better, distance, old)
            number[live] = np.where(better, at, old_number)
            frontier = np.minimum(below, above)
            more = ((np.einsum("ij,ij->i", frontier, frontier) <= best[live])
                    & ~met.all(axis=1))
            if not more.any():
                break
            live, x, met = live[more], x[more], met[more]
            left, right = left[more], right[more]
        return number, best


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.slice(start, BLOCK_ROWS)
        flat = part.column("vector").flatten().to_numpy().astype(np.int64)
        yield part, flat.reshape(part.num_rows, -1)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """{(centroid, dimension): sum over its vectors}; dimension -1 holds their number."""
    k, dims = centroids.shape

    def sums(batches):
        index = SortedCentroids(centroids)
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, x in _blocks(batch):
                number, _ = index.nearest(x)
                order = np.argsort(number, kind="stable")
                used, first, count = np.unique(number[order], return_index=True,
                                               return_counts=True)
                total[used, 1:] += np.add.reduceat(x[order], first, axis=0)
                total[used, 0] += count
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, dims + 1),
            "dim": np.tile(np.arange(-1, dims), len(used)),
            "total": total[used].ravel()})

    rows = (vectors.mapInArrow(sums, "cluster long, dim long, total long")
            .groupBy("cluster", "dim").agg(F.sum("total").alias("total")).collect())
    return {(r.cluster, r.dim): r.total for r in rows}


def _moved(centroids: np.ndarray, sums: dict[tuple[int, int], int]) -> np.ndarray:
    """Each centroid with vectors at their mean, rounded down; the others stay."""
    out = centroids.copy()
    for k in range(len(centroids)):
        if (k, -1) in sums:
            out[k] = [sums[k, d] // sums[k, -1] for d in range(centroids.shape[1])]
    return out


def whole_vectors(vector_col: str, dims: int, scale: int) -> Column:
    """The vector with each component x as floor(scale * x), or NULL if it can't be used."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < component_limit(dims)), F.lit(False)))
    return F.when((F.size(vector_col) == dims) & usable,
                  F.transform(scaled, lambda x: F.floor(x).cast("int")))


def cluster_vectors(df: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64,
                    scale: int = 256, seed: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The centroid of every vector after ``rounds`` rounds.

    Vectors need ``dims`` components, none NULL, infinite or not a number; others are left
    out, as are those with a component of :func:`component_limit` or more after scaling.
    Components count as floor(``scale`` * x). The first centroids are the ``k`` vectors (all, if
    there are fewer) with the smallest SHA-256 of ``<seed>:<id>``; vectors without an id come
    last there. Repeated rows each count, and other columns of ``df`` are not read. An empty
    table gives no rows.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all; NULL beyond 64 bits) and ``centroid``."""
    spark = df.sparkSession
    path = scratch_path(spark, "centroids")
    (df.select(F.col(id_col).alias("id"), whole_vectors(vector_col, dims, scale)
               .alias("vector"))
     .where(F.col("vector").isNotNull()).write.parquet(f"{path}/vectors"))
    vectors = spark.read.parquet(f"{path}/vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(start.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dims)
    for _ in range(rounds if first else 0):
        centroids = _moved(centroids, _cluster_sums(vectors.select("vector"), centroids))

    def assign(batches):
        index = SortedCentroids(centroids)
        for batch in batches:
            for part, x in _blocks(batch):
                number, distance = index.nearest(x)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(number, pa.int32()), pa.array(distance)],
                    names=["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    (vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
     .write.parquet(f"{path}/assigned"))
    assigned = spark.read.parquet(f"{path}/assigned")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def long(value: int) -> int | None:
        return value if value < 1 << 63 else None

    clusters = spark.createDataFrame(
        [(c, long(total), long(sum(inertia.values())), centroids[c].tolist())
         for c, total in sorted(inertia.items())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia",
                    "inertia", "centroid"))
