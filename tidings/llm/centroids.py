"""Clusters of vectors around centroids, by equal-average equal-variance search.

The squared distance of two vectors is at least d times the squared difference
of their means plus d times that of their standard deviations.  Centroids are
sorted by mean.  A vector looks at the one nearest to its own mean first and
goes outward on both sides, passing over every centroid that this bound rules
out, until the means alone rule out all that are left.  What remains is
compared in whole numbers, so the result is that of a full comparison.

Tasks see one batch of vectors at a time and the centroids, and return one sum
per centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import stored
from tidings.llm.vectors import matrix, whole_vectors

#: Vectors with neighbouring means that go through the sorted centroids together.
TILE = 512


class SortedCentroids:
    """Centroids (rows of whole numbers) in the order of their means."""

    def __init__(self, centroids: np.ndarray):
        cells = centroids.astype(np.float64)
        self.number = np.argsort(cells.sum(axis=1), kind="stable")
        self.cells = cells[self.number]
        self.sums, self.spreads, self.squares = self._figures(self.cells)

    @staticmethod
    def _figures(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum, standard deviation times the number of components, and squared length of every row."""
        sums, squares = cells.sum(axis=1), np.einsum("ij,ij->i", cells, cells)
        return sums, np.sqrt(np.maximum(cells.shape[1] * squares - sums**2, 0)), squares

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every vector's nearest centroid; the smaller number wins a tie."""
        order = np.argsort(vectors.sum(axis=1), kind="stable")
        number, distance = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
        for start in range(0, len(order), TILE):
            rows = order[start : start + TILE]
            number[rows], distance[rows] = self._scan(vectors[rows].astype(np.float64))
        return number, distance

    def _scan(self, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = tile.shape[1]
        sums, spreads, squares = self._figures(tile)
        gaps = np.maximum(0, np.maximum(sums[0] - self.sums, self.sums - sums[-1]))
        best, owner = np.full(len(tile), np.inf), np.full(len(tile), len(self.number))
        middle = np.abs(self.sums - sums[len(sums) // 2])
        for c in np.lexsort((middle, gaps)):
            if gaps[c] ** 2 > size * best.max():
                break
            bound = (sums - self.sums[c]) ** 2 + (spreads - self.spreads[c]) ** 2
            # The bound is rounded, so it has to exceed the best distance clearly.
            near = np.flatnonzero(bound * (1 - 1e-9) - 1 <= size * best)
            seen = tile if len(near) == len(tile) else tile[near]
            far = squares[near] - 2 * (seen @ self.cells[c]) + self.squares[c]
            better = (far < best[near]) | ((far == best[near]) & (self.number[c] < owner[near]))
            best[near[better]], owner[near[better]] = far[better], self.number[c]
        return owner, best


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of every component over the vectors nearest to each centroid, and their number, in one task."""
    k, size = centroids.shape
    search, totals, counts = SortedCentroids(centroids), np.zeros((k, size), np.int64), np.zeros(k, np.int64)
    for batch in batches:
        cells = matrix(batch.column("cells"), size)
        number, _ = search.nearest(cells)
        order = np.argsort(number, kind="stable")
        used, first, own = np.unique(number[order], return_index=True, return_counts=True)
        if len(used):
            totals[used] += np.add.reduceat(cells[order].astype(np.int64), first, axis=0)
            counts[used] += own
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(used, size).astype(np.int32)), pa.array(np.tile(np.arange(size, dtype=np.int32), len(used))),
         pa.array(totals[used].reshape(-1)), pa.array(np.repeat(counts[used], size))], ["cluster", "position", "total", "n"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    search = SortedCentroids(centroids)
    for batch in batches:
        number, distance = search.nearest(matrix(batch.column("cells"), centroids.shape[1]))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components count as whole numbers floor(scale * x).  The k vectors with the
    smallest hash of ``seed`` and id are the first centroids; each round moves
    every centroid to the mean of its vectors, rounded down, and leaves one
    without vectors where it is.

    Null vectors and those with another size or with null or non-finite
    components are left out.  Repeated rows and ids count as often as they
    occur.  Fewer than k vectors give as many clusters; an empty table gives none.
    """
    cells = stored(whole_vectors(vectors, size, scale).select("vec_id", "cells"), "cluster-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = cells.orderBy(draw, "cells").limit(k).collect()
    centroids = np.array([row["cells"] for row in first], np.int64).reshape(-1, size)
    if not first:
        return cells.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        parts = cells.mapInArrow(lambda batches, c=centroids: _sums(batches, c), "cluster int, position int, total bigint, n bigint")
        moved = centroids.copy()
        for row in parts.groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            moved[row["cluster"], row["position"]] = row["total"] // row["n"]
        centroids = moved
    assigned = cells.mapInArrow(lambda batches, c=centroids: _assigned(batches, c), "vec_id bigint, cluster int, distance bigint")
    return assigned, centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every stored vector, with the spread of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    assigned = stored(assigned, "vector-clusters")
    inertia = {row["cluster"]: row["s"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame([(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
