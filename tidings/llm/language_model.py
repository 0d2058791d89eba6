"""Scores of texts under a word bigram model with deleted interpolation.

The probability of a word mixes its share after the word before, its share in
all text, and a uniform one.  How far to trust the first depends on how often
the word before was seen, so each range of that frequency has weights of its
own.  Expectation-maximisation finds them on held-out counts: every training
token is predicted from the counts without itself.

Documents are kept in blocks, and a block asks for the corpus count of each of
its distinct words and word pairs once.  Requests are sorted by hash and split
into ranges; one task adds up a range over all blocks and answers in the order
in which it was asked.  No table of the corpus is held whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents, stored
from tidings.llm.words import hashed, mixed, slices, split_words

END = np.uint64(0)
BLOCK_BYTES = 8 << 20
#: Distinct words and pairs, counted once per block, that one task adds up.
KEYS_PER_RANGE = 8_000_000
#: Steps per doubling in which probabilities are told apart when the weights are learned.
STEPS = 8
NEVER = 1 - (1 << 20)
BLOCKS = "block bigint, doc_ids array<bigint>, held_out array<boolean>, sizes array<int>, words binary, codes binary, n_keys bigint, n_train bigint"
ANSWERS = "pairs boolean, part bigint, block bigint, counts binary, n_distinct bigint"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; bytes of equal weight lie together, so small numbers take little space."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _arrow(columns: dict, schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64(),
             "array<bigint>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()), "array<int>": pa.list_(pa.int32()), "int": pa.int32()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, held_out, text) as blocks of word codes; the most frequent word of a block has code 0."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for texts in slices(batch.column("text"), BLOCK_BYTES):
            words, bounds = split_words(texts)
            tokens = np.insert(hashed(words), bounds[1:], END)
            sizes = np.diff(bounds) + 1
            held_out = batch.column("held_out").slice(start, len(texts))
            train = np.repeat(~held_out.to_numpy(zero_copy_only=False).astype(bool), sizes)
            own, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            code = np.empty(len(own), np.uint32)
            code[order] = np.arange(len(own), dtype=np.uint32)
            yield _arrow({"block": [number], "doc_ids": [batch.column("doc_id").slice(start, len(texts)).to_pylist()],
                          "held_out": [held_out.to_pylist()], "sizes": [sizes.astype(np.int32)], "words": [pack(own[order])],
                          "codes": [pack(code[codes])], "n_keys": [2 * len(tokens)], "n_train": [int(train.sum())]}, BLOCKS)
            number, start = number + 1, start + len(texts)


class Block:
    """One block's tokens with its distinct words and word pairs, both sorted by hash."""

    def __init__(self, row: dict):
        self.row = row
        self.sizes = np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.train = np.repeat(~np.array(row["held_out"], bool), self.sizes)
        words, codes = unpack(row["words"], np.uint64), unpack(row["codes"], np.uint32)
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        self.words, self.word = words[order], place[codes]
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = np.searchsorted(self.words, END)  # a text starts after the end of another
        self.pairs, self.pair = np.unique(mixed(mixed(self.words)[self.before] + self.words[self.word]), return_inverse=True)

    def requests(self, parts: int) -> Iterator[dict]:
        for pairs, keys, at in ((False, self.words, self.word), (True, self.pairs, self.pair)):
            counts = np.bincount(at[self.train], minlength=len(keys)).astype(np.uint32)
            bounds = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(parts)], np.uint64))
            for part, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(keys)])):
                if a < b:
                    yield {"pairs": pairs, "part": part, "block": self.row["block"], "counts": pack(counts[a:b]),
                           "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0)))}

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts for every token: of the pair it ends, of the word before and of itself."""
        answers = {kind: np.concatenate([unpack(a["counts"], np.uint32) for a in sorted(self.row["answers"], key=lambda a: a["part"])
                                         if a["pairs"] == kind]).astype(np.int64) for kind in (False, True)}
        return answers[True][self.pair], answers[False][self.before], answers[False][self.word]


def _add_up(requests: pa.Table) -> pa.Table:
    """Corpus counts of one range of keys, in the order of each block's request."""
    rows = requests.to_pylist()
    keys = [np.cumsum(unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate([unpack(r["counts"], np.uint32) for r in rows]), minlength=len(distinct))
    answers = np.split(np.minimum(total, 2**32 - 1).astype(np.uint32)[at], np.cumsum([len(k) for k in keys])[:-1])
    return pa.Table.from_batches([_arrow({
        "pairs": [r["pairs"] for r in rows], "part": [r["part"] for r in rows], "block": [r["block"] for r in rows],
        "counts": [pack(a) for a in answers], "n_distinct": [int((total > 0).sum()), *[0] * (len(rows) - 1)]}, ANSWERS)])


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one number per doubling of its frequency."""
    return np.frexp(context.astype(float))[1].astype(np.int64)


def _steps(share: np.ndarray) -> np.ndarray:
    return np.where(share > 0, np.rint(STEPS * np.log2(np.where(share > 0, share, 1))), NEVER).astype(np.int64)


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform share per bucket, from rows (bucket, pair steps, word steps, tokens).

    A bucket without tokens takes equal weights; one imagined token per share keeps every weight above 0.
    """
    weights = np.full((66, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket, n = cells[:, 0], cells[:, 3].astype(float)
    shares = np.stack([*(np.where(c > NEVER, 2.0 ** (np.maximum(c, -1000) / STEPS), 0) for c in cells[:, 1:3].T), np.full(len(cells), uniform)], 1)
    for _ in range(rounds):
        expected = weights[bucket] * shares
        expected *= (n / expected.sum(axis=1))[:, None]
        total = np.ones_like(weights)
        np.add.at(total, bucket, expected)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, held_out): token counts, unigram score and model score.

    Scores are log10 probabilities of the whole text with its end.  Counts come
    from the rows that are not held out.  A null text is empty.
    """
    spark = docs.sparkSession
    blocks = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
                    .mapInArrow(_blocks, BLOCKS), "blocks")
    n_keys, n_train = (int(x or 0) for x in blocks.agg(F.sum("n_keys"), F.sum("n_train")).first())
    parts = 1 + n_keys // KEYS_PER_RANGE

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            for request in Block(row).requests(parts):
                yield _arrow({k: [v] for k, v in request.items()}, "pairs boolean, part bigint, block bigint, counts binary, keys binary")

    requests = blocks.mapInArrow(ask, "pairs boolean, part bigint, block bigint, counts binary, keys binary")
    answers = stored(requests.groupBy("pairs", "part").applyInArrow(_add_up, ANSWERS), "answers")
    n_words = int(answers.where("not pairs").agg(F.sum("n_distinct")).first()[0] or 0)
    answered = answers.groupBy("block").agg(F.collect_list(F.struct("pairs", "part", "counts")).alias("answers"))
    known = stored(blocks.join(answered, "block"), "answered-blocks")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            block = Block(row)
            pair, before, word = (c[block.train] - 1 for c in block.counts())  # without the token itself
            cells = (_bucket(before) << 40) + ((_steps(pair / np.maximum(before, 1)) - NEVER) << 20) + _steps(word / max(1, n_train - 1)) - NEVER
            cells, n = np.unique(cells, return_counts=True)
            steps = [(cells >> at & (1 << 20) - 1) + NEVER for at in (20, 0)]
            yield _arrow({"bucket": cells >> 40, "pair": steps[0], "word": steps[1], "n": n}, "bucket bigint, pair bigint, word bigint, n bigint")

    # At most one row per bucket and pair of steps, however large the corpus.
    cells = known.mapInArrow(tally, "bucket bigint, pair bigint, word bigint, n bigint").groupBy("bucket", "pair", "word").agg(F.sum("n")).toPandas()
    uniform = 1 / (n_words + 1)
    weights = spark.sparkContext.broadcast(learn_weights(cells.to_numpy(np.int64), uniform))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            block = Block(row)
            pair, before, word = block.counts()
            mix = weights.value[_bucket(before)]
            share = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * word / max(1, n_train) + mix[:, 2] * uniform
            total = lambda values: np.add.reduceat(values, block.starts)
            yield _arrow({"doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": block.sizes,
                          "n_known": total((word > 0).astype(np.int64)), "train_tokens": [n_train] * len(block.sizes),
                          "base_score": total(np.log10((word + 1) / (n_train + n_words + 1))), "score": total(np.log10(share))}, SCORES)

    return known.mapInArrow(score, SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every stored document; a seventh of them, by checksum of the id, is kept from the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(documents(spark, tables_dir).select("doc_id", "text", held_out.alias("held_out")))
