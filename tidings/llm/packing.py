"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  How
many pieces there are of each length is all that the packing needs: taking the
longest lengths first, each piece joins the shortest pack that still has room
(shortest-pack-first), for whole groups of equal packs at once.  The outcome is
a short list of patterns.  The k-th piece of a length then takes the k-th place
that the patterns hold for that length, so documents meet their sequences
through a rank instead of a search.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.frames import documents, stored

END_ID = 1
SEQUENCE = 2048
PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"
#: Split pattern of byte-level BPE vocabularies of this kind.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows that share one counter when pieces of a length are numbered.
ROWS_PER_COUNTER = 200_000

_encoders: dict[int, Encoder] = {}


class Encoder:
    """Token ids of a byte-level BPE tokenizer file.

    Ordinary text goes through tiktoken with the same vocabulary, which gives
    the same ids in a quarter of the time; texts that contain one of the file's
    special tokens go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.exact = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Printable stand-ins of the bytes: visible Latin-1 characters stand for themselves, the rest follow from U+0100.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer definition, built once per Python process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def cut(ids: list[int], length: int = SEQUENCE) -> list[dict]:
    """Pieces of at most ``length`` ids with the end id appended, each with its checksum."""
    all_ids = np.array([*ids, END_ID], "<u4")
    return [{"start": at, "length": min(length, len(all_ids) - at), "ids_crc32": zlib.crc32(all_ids[at : at + length].tobytes()),
             "doc_tokens": len(all_ids)} for at in range(0, len(all_ids), length)]


def pieces(text: Column, definition: str, spark: SparkSession) -> Column:
    """Array of the pieces of each text; a null text is empty and still has its end id."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(PIECES)
    def cut_texts(texts: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        fields = ("start", "length", "ids_crc32", "doc_tokens")
        return pa.array([cut(own.ids(t.as_py() or "")) for t in texts], pa.list_(pa.struct([(f, pa.int64()) for f in fields])))

    return cut_texts(text)


@dataclass
class Places:
    """Places for pieces, as runs of equal ones: pieces ``rank`` to the next run's, of one length, go to
    consecutive sequences from ``sequence``, all at ``offset``.  Sorted by length and rank."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_packs(histogram: dict[int, int], capacity: int = SEQUENCE) -> Places:
    """Shortest-pack-first packing of a length histogram.

    The plan's size depends on how many different lengths there are, at most
    ``capacity``, and not on how many pieces.
    """
    groups: list[tuple[int, int, int]] = []  # (-room, first sequence, packs): equal packs with consecutive numbers
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank, later = histogram[length], 0, []
        while left:
            if groups and -groups[0][0] >= length:
                room, first, packs = heapq.heappop(groups)
                room = -room
            else:
                # No open pack has room: the pieces left start new packs, several to a pack where they fit.
                each = max(1, min(capacity // length, left))
                room, first, packs = capacity, sequences, -(-left // each)
                sequences += packs
            used = min(left, packs)
            runs.append((length, rank, first, capacity - room))
            rank, left = rank + used, left - used
            for size, start, rest in ((used, first, room - length), (packs - used, first + used, room)):
                if size and rest:
                    heapq.heappush(groups, (-rest, start, size))
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Places(*columns)


def _ranked(cut_docs: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a length into one task."""
    counters = 1 + cut_docs.count() // ROWS_PER_COUNTER
    dealt = cut_docs.withColumn("counter", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(counters)))
    sizes = dealt.groupBy("length", "counter").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("counter").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "counter", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "counter").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("own", F.row_number().over(own) - 1).join(firsts, ["length", "counter"])
            .withColumn("rank", F.col("first") + F.col("own")).drop("counter", "own", "first"))


def pack_documents(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    Columns: ``keep`` of ``docs``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Every row of ``docs`` is
    packed, repeated ones too.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    cut_docs = stored(docs.select(*keep, F.inline(pieces(F.col("text"), definition, spark))), "pieces")
    histogram = {r["length"]: r["count"] for r in cut_docs.groupBy("length").count().collect()}  # at most SEQUENCE rows
    shared = spark.sparkContext.broadcast(plan_packs(histogram))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        places, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        span = np.int64(1) << 48
        run = np.searchsorted(places.length * span + places.rank, length * span + rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(places.sequence[run] + rank - places.rank[run]), pa.array(places.offset[run])], ["sequence_id", "offset"])

    return (_ranked(cut_docs).withColumn("place", place("length", "rank"))
            .select(*keep, "start", "length", "ids_crc32", "doc_tokens", "place.*"))


def document_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document packed with the byte-level BPE file in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(documents(spark, tables_dir), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
