"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's method with resident members.  Every part of
every vector lives with the owner of its entry; an owner is one (position,
entry, salt), so that a crowded entry has several.  In each round the owners
compare their members with the new codebook.  Only parts that now belong to
another entry are shuffled, to their new owner, and only they change the sums
from which the next codebook is made.

Members are never rewritten: a round adds one table with the parts that moved.
Whether a member is still where a table has it follows from the codebooks since
then, which are small and known to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import stored
from tidings.llm.language_model import pack, unpack
from tidings.llm.vectors import matrix, whole_vectors

#: Owners that share the members of one entry.
SALTS = 16
MEMBERS = "position int, origin int, entry int, salt int, n bigint, totals array<bigint>, members binary"


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for every part, the lower one of equals, and the squared distance."""
    rows, entries = parts.astype(np.float64), codebook.astype(np.float64)
    far = np.einsum("ij,ij->i", entries, entries) - 2 * (rows @ entries.T)
    best = far.argmin(axis=1)
    return best, (far[np.arange(len(rows)), best] + np.einsum("ij,ij->i", rows, rows)).astype(np.int64)


def _members(position: int, origin: int, entries: np.ndarray, parts: np.ndarray, salt: int) -> Iterator[tuple]:
    """One row for each entry that receives parts from ``origin``."""
    order = np.argsort(entries, kind="stable")
    used, first = np.unique(entries[order], return_index=True)
    for entry, group in zip(used.tolist(), np.split(parts[order], first[1:])):
        yield (position, origin, entry, salt % SALTS, len(group), group.sum(axis=0, dtype=np.int64).tolist(),
               pack(group.reshape(-1)))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] * 4 + [pa.int64(), pa.list_(pa.int64()), pa.binary()]
    columns = list(zip(*rows)) if rows else [[]] * len(kinds)
    names = [field.split()[0] for field in MEMBERS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _settle(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every part of whole vectors, on its way to the owner of its nearest entry."""
    positions, _, width = codebooks.shape
    for number, batch in enumerate(batches):
        cells = matrix(batch.column("cells"), positions * width)
        rows = []
        for p in range(positions if len(cells) else 0):
            parts = np.ascontiguousarray(cells[:, p * width : (p + 1) * width])
            rows += _members(p, -1, nearest_entries(parts, codebooks[p])[0], parts, number)
        yield _batch(rows)


def _migrate(batches: Iterator[pa.RecordBatch], history: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The members that the latest codebook gives to another entry, on their way there.

    ``history`` holds the codebooks of all rounds; a table of round j lists each
    part under its entry of that round.
    """
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            width, position, entry = history[0].shape[2], row["position"], row["entry"]
            parts = unpack(row["members"], np.int32).reshape(-1, width)
            for codebooks in history[row["round"] + 1 : -1]:
                parts = parts[nearest_entries(parts, codebooks[position])[0] == entry]
            target = nearest_entries(parts, history[-1][position])[0]
            gone = target != entry
            if gone.any():
                rows += _members(position, entry, target[gone], parts[gone], row["salt"] + len(history))
        yield _batch(rows)


def _add_changes(moved: DataFrame, totals: np.ndarray, counts: np.ndarray) -> None:
    """Add the moved parts to the sums of their new entries and take them from those of the old."""
    sides = F.array(F.struct(F.col("entry").alias("e"), F.lit(1).alias("sign")),
                    F.struct(F.col("origin").alias("e"), F.lit(-1).alias("sign")))
    changes = (moved.select("position", "n", "totals", F.explode(sides).alias("side")).where("side.e >= 0")
               .select("position", "side.e", (F.col("n") * F.col("side.sign")).alias("n"), "side.sign", F.posexplode("totals"))
               .groupBy("position", "e", "pos").agg(F.sum("n").alias("n"), F.sum(F.col("col") * F.col("sign")).alias("total")))
    for row in changes.collect():
        totals[row["position"], row["e"], row["pos"]] += row["total"]
        if row["pos"] == 0:
            counts[row["position"], row["e"]] += row["n"]


def learn_codebooks(cells: DataFrame, positions: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (position, entry, component) for the whole-number vectors in ``vec_id`` and ``cells``.

    The vectors with the smallest ids are the first entries.  Each round moves
    every entry to the mean of its parts, rounded down; an entry without parts stays.
    """
    first = cells.orderBy("vec_id", "cells").limit(entries).collect()
    if not first:
        return np.empty((positions, 0, 0), np.int64)
    start = np.array([row["cells"] for row in first], np.int64).reshape(len(first), positions, -1)
    history = [np.ascontiguousarray(start.transpose(1, 0, 2))]
    totals, counts = np.zeros_like(history[0]), np.zeros(history[0].shape[:2], np.int64)
    tables: list[DataFrame] = []
    for number in range(rounds):
        if number == 0:
            moved = cells.select("cells").mapInArrow(lambda batches, c=history[0]: _settle(batches, c), MEMBERS)
        else:
            residents = reduce(DataFrame.unionAll, tables)
            moved = residents.mapInArrow(lambda batches, h=list(history): _migrate(batches, h), MEMBERS)
        moved = stored(moved.repartition("position", "entry", "salt"), "codebook-members")
        _add_changes(moved, totals, counts)
        tables.append(moved.select("position", "entry", "salt", "members", F.lit(number).alias("round")))
        history.append(np.where(counts[:, :, None] > 0, totals // np.maximum(counts, 1)[:, :, None], history[-1]))
    return history[-1]


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    positions, _, width = codebooks.shape
    for batch in batches:
        cells = matrix(batch.column("cells"), positions * width)
        codes, error = np.empty((len(cells), positions), np.uint8), np.zeros(len(cells), np.int64)
        for p in range(positions):
            codes[:, p], own = nearest_entries(cells[:, p * width : (p + 1) * width], codebooks[p])
            error += own
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                          pa.array(error)], ["vec_id", "label", "code", "error"])


def compress_vectors(vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6, size: int = 64,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error`` of every vector, and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Vectors have ``size`` components, which count as floor(scale * x),
    and are cut into ``positions`` equal parts.  A codebook has at most 256 entries.

    Null vectors and those with another size or with null or non-finite
    components are left out.  Repeated rows and ids count as often as they
    occur.  Fewer vectors than entries give smaller codebooks; an empty table gives none.
    """
    if size % positions or entries > 256:
        raise ValueError("the parts of a vector must be equal, and a code digit pair tells 256 entries apart")
    cells = stored(whole_vectors(vectors, size, scale).select("vec_id", F.col("label").cast("bigint").alias("label"), "cells"),
                   "compress-vectors")
    codebooks = learn_codebooks(cells, positions, entries, rounds)
    coded = "vec_id bigint, label bigint, code string, error bigint"
    return cells.mapInArrow(lambda batches: _encode(batches, codebooks), coded), codebooks


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every stored vector, the error of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
