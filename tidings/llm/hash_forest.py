"""Nearest vectors by cosine, from a forest of sorted hash strings.

A tree gives every vector a long string of bits: on which side of random planes
it lies.  Strings are kept in sorted arrays, so all vectors that share a prefix
with a query lie side by side.  A search descends to the longest prefixes that
the query shares with enough vectors.  Then it ascends in all trees at once, one
bit at a time, and compares the vectors that come in.  It ends when a vector as
near as the worst one kept would hardly be missed by every tree.

Vectors are dealt into blocks.  A task holds one block with its forest and reads
the queries past it, so memory depends on neither the number of vectors nor
that of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.frames import stored
from tidings.llm.vectors import finite_vectors, matrix

TREES = 32
BITS = 32
#: Most vectors in a block, and the fewest blocks, so that small tables are searched in parallel too.
BLOCK_ROWS = 250_000
LEAST_BLOCKS = 12
#: Chance that all trees miss a vector as near as the worst one kept, at which a search ends.
MISSED = 0.1
#: How far apart two renderings of one cosine in single precision can be.
ROUNDING = 1e-5
FOUND = "query_id bigint, vec_id bigint, score double"


class Forest:
    """The sorted hash strings of one block of distinct vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.units = (self.vectors / self.lengths[:, None]).astype(np.float32)
        self.planes = np.random.default_rng(vectors.shape[1]).standard_normal((TREES, vectors.shape[1], BITS)).astype(np.float32)
        strings = self._strings(self.units)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.mark = np.full(len(vectors), -1, np.int64)

    def _strings(self, units: np.ndarray) -> np.ndarray:
        """Bit string of every vector in every tree, as numbers that sort alike."""
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((units @ planes) > 0) @ weights for planes in self.planes])

    def _ranges(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors with each query's prefix lie, by prefix length, query and tree."""
        strings = self._strings(units)
        low, high = np.empty((2, BITS + 1, len(units), TREES), np.int32)
        for length in range(BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree in range(TREES):
                low[length, :, tree] = np.searchsorted(self.strings[tree], strings[tree] & ~rest, "left")
                high[length, :, tree] = np.searchsorted(self.strings[tree], strings[tree] | rest, "right")
        return low, high

    def nearest(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows of at least its k nearest vectors found and their exact cosines."""
        queries = queries.astype(np.float64)
        lengths = np.sqrt((queries**2).sum(axis=1))
        units = (queries / lengths[:, None]).astype(np.float32)
        low, high = self._ranges(units)
        depth = (np.cumsum((high - low).sum(axis=2)[::-1] >= k, axis=0) == 0).sum(axis=0)
        for q, unit in enumerate(units):
            rows, near = self._ascend(unit, low[:, q], high[:, q], BITS - min(int(depth[q]), BITS), k)
            if len(near) > k:
                rows = rows[near >= np.partition(near, -k)[-k] - ROUNDING]
            yield rows, (self.vectors[rows] * queries[q]).sum(axis=1) / (self.lengths[rows] * lengths[q])

    def _ascend(self, unit: np.ndarray, low: np.ndarray, high: np.ndarray, length: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows, near = np.empty(0, np.int32), np.empty(0, np.float32)
        left = right = low[length]
        while True:
            spans = [self.order[t, a:b] for t in range(TREES) for a, b in ((low[length, t], left[t]), (right[t], high[length, t])) if a < b]
            left, right = low[length], high[length]
            if spans:
                new = np.concatenate(spans)
                new = new[self.mark[new] < 0]
                self.mark[new] = np.arange(len(new))
                new = new[self.mark[new] == np.arange(len(new))]
                rows, near = np.concatenate([rows, new]), np.concatenate([near, self.units[new] @ unit])
            if length == 0 or (len(near) >= k and self._missed(float(np.partition(near, -k)[-k]), length) <= MISSED):
                self.mark[rows] = -1
                return rows, near
            length -= 1

    @staticmethod
    def _missed(cosine: float, length: int) -> float:
        """Chance that a vector at this cosine shares a prefix of this length with the query in no tree."""
        return (1 - (1 - np.arccos(min(1.0, max(-1.0, cosine))) / np.pi) ** length) ** TREES


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different vectors of a block, each with its smallest ids."""
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
    return vectors[first], [group[:most] for group in np.split(ids, first[1:])]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Nearest vectors within each block, whose rows arrive before the queries that are to search it."""
    key, held, forest, owners = None, [], None, []
    for batch in batches:
        block, size, query = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("block", "size", "is_query"))
        ids = batch.column("vec_id").to_numpy()
        changes = np.flatnonzero((np.diff(block) != 0) | (np.diff(size) != 0) | (np.diff(query.astype(np.int8)) != 0)) + 1
        for start, stop in zip(np.r_[0, changes], np.r_[changes, len(ids)]):
            if start == stop:
                continue
            if key != (block[start], size[start]):
                key, held, forest = (block[start], size[start]), [], None
            vectors = matrix(batch.column("embedding").slice(start, stop - start), int(size[start]))
            if not query[start]:
                held.append((ids[start:stop], vectors.copy()))
                continue
            if forest is None and held:
                distinct, owners = _distinct(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), k + 1)
                forest, held = Forest(distinct), []
            if forest is None:
                continue
            found = []
            for query_id, (rows, scores) in zip(ids[start:stop].tolist(), forest.nearest(vectors, k + 1)):
                pairs = sorted((-score, i) for row, score in zip(rows, scores.tolist()) for i in owners[row].tolist() if i != query_id)
                found += [(query_id, i, -score) for score, i in pairs[:k]]
            columns = list(zip(*found)) if found else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                             ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k vectors found with the largest cosine to each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A
    query is not its own neighbour: vectors with its id are passed over.  Ties
    go to the smaller id.

    Vectors that are null, zero or empty, or have null or non-finite components
    take no part, nor do rows without an id.  Of several rows with one id, the one
    with the least vector counts.  Vectors are compared with those of equal size
    only.  With fewer than k others, all are returned; empty tables give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = finite_vectors(df.where("vec_id IS NOT NULL")).where(F.exists("embedding", lambda x: x != 0))
        return sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    rows = stored(usable(vectors), "forest-vectors")
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    placed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_query"), "vec_id", "embedding")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                                   F.lit(True).alias("is_query"), "vec_id", "embedding")
    blocked = placed.unionAll(asked).withColumn("size", F.size("embedding")).repartition(blocks, "block")
    found = blocked.sortWithinPartitions("block", "size", "is_query").mapInArrow(lambda batches: _search(batches, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
