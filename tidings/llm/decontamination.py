"""Training documents that contain benchmark items.

The benchmark items form a BM25 inverted index; every passage of every document
is a query against it.  Passages overlap so that an item copied into a document
lies whole inside one of them.  Upper bounds skip most work, as in block-max
WAND: first the sum of each word's best weight anywhere in the index, then the
sum of its best weight in each block of items, and only then the scores of the
items in the blocks that are left.  A bound never lies below a score, so no
passage above the threshold is lost.  An item found this way counts when both
its question (the opening half of its words) and its answer (the rest) overlap
with the passage.  Items too short for that count when a text holds all their
words in a row.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents, free_name, stored
from tidings.llm.words import chained, hashed, slices, split_words

LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
PUNCTUATION = """.,;:!?"'()[]{}*#%&$|<>"""


@dataclass(frozen=True)
class LeakRules:
    """``score_share``: least BM25 score, as a share of the score of the item against itself.
    ``overlap``: least share of the word n-grams of question and answer that the passage must hold.
    ``index_words``: most words in one index; a larger benchmark is searched in several indexes.
    """

    score_share: float = 0.5
    overlap: float = 0.6
    ngram: int = 3
    block: int = 8
    index_words: int = 2_000_000
    k1: float = 1.2
    b: float = 0.75


def _plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words without surrounding punctuation, and each text's bounds."""
    words, bounds = split_words(pc.utf8_lower(texts))
    words = pc.utf8_trim(words, characters=PUNCTUATION)
    real = pc.not_equal(words, "")
    return words.filter(real), np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[bounds]


def _positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``starts[i]:ends[i]``, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class ItemIndex:
    """Posting lists of the items' words with BM25 weights, and their maxima per block of items.

    ``items`` and ``weights`` hold the postings of word w at ``lists[w]:lists[w + 1]``;
    ``blocks`` and ``block_weights`` hold its blocks at ``block_lists[w]:block_lists[w + 1]``.
    """

    def __init__(self, item_ids: list[int], texts: list[str], rules: LeakRules):
        self.rules = rules
        words, bounds = _plain_words(pa.array(texts, pa.string()))
        sizes = np.diff(bounds)
        order = np.argsort(sizes, kind="stable")  # items of like length share a block, which keeps its bound tight
        self.ids, n = np.array(item_ids, np.int64)[order], len(texts)
        self.starts, self.ends, self.hashes = bounds[:-1][order], bounds[1:][order], hashed(words)
        coded = words.dictionary_encode()
        self.terms, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        row = np.empty(n, np.int64)
        row[order] = np.arange(n)
        postings, counts = np.unique(codes * n + np.repeat(row, sizes), return_counts=True)
        term, items = postings // n, postings % n
        found = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (n - found + 0.5) / (found + 0.5))
        length = rules.k1 * (1 - rules.b + rules.b * sizes[order] / max(1.0, sizes.mean()))
        self.items = items.astype(np.int32)
        self.weights = (idf[term] * counts * (rules.k1 + 1) / (counts + length[items])).astype(np.float32)
        self.lists = np.concatenate([[0], np.cumsum(found)])
        self.own_scores = np.bincount(items, self.weights, n)
        self.short = sizes[order] < 2 * rules.ngram
        self.least = np.where(self.short, np.inf, self.own_scores * rules.score_share)  # short items are looked up whole
        self.block_least = np.minimum.reduceat(self.least, np.arange(0, n, rules.block))
        n_blocks = len(self.block_least)
        in_block, first = np.unique(term * n_blocks + items // rules.block, return_index=True)
        self.blocks = (in_block % n_blocks).astype(np.int32)
        self.block_weights = np.maximum.reduceat(self.weights, first)
        self.block_lists = np.searchsorted(in_block // n_blocks, np.arange(len(self.terms) + 1))
        self.best = np.append(np.maximum.reduceat(self.weights, self.lists[:-1]), 0).astype(np.float64)  # the last one is for words not in the index
        self.phrases = {}
        for size in np.unique(sizes[order][self.short]):
            rows = np.flatnonzero(sizes[order] == size)
            runs = chained(self.hashes[_positions(self.starts[rows], self.ends[rows])].reshape(-1, size).T, size)[0]
            by_run = np.argsort(runs, kind="stable")
            self.phrases[int(size)] = runs[by_run], rows[by_run]
        self.step = int(sizes.max())

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        words, bounds = _plain_words(texts)
        codes = pc.fill_null(pc.index_in(words, value_set=self.terms), len(self.terms)).to_numpy()
        total = np.concatenate([[0.0], np.cumsum(self.best[codes])])
        passages = np.maximum(1, -(-np.diff(bounds) // self.step) - 1)  # each two steps long, one step apart
        text = np.repeat(np.arange(len(texts)), passages)
        start = bounds[text] + self.step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
        end = np.minimum(start + 2 * self.step, bounds[text + 1])
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for p in np.flatnonzero(total[end] - total[start] >= self.block_least.min() * 0.999):
            terms = np.unique(codes[start[p] : end[p]])
            terms = terms[terms < len(self.terms)]
            at = _positions(self.block_lists[terms], self.block_lists[terms + 1])
            open_blocks = np.bincount(self.blocks[at], self.block_weights[at], len(self.block_least)) >= self.block_least * 0.999
            if not open_blocks.any():
                continue
            at = _positions(self.lists[terms], self.lists[terms + 1])
            at = at[open_blocks[self.items[at] // self.rules.block]]
            scores = np.bincount(self.items[at], self.weights[at], len(self.ids))
            rows = np.flatnonzero(scores >= self.least)
            if len(rows):
                runs = chained(hashed(words.slice(start[p], end[p] - start[p])), self.rules.ngram)
                for row in rows:
                    self._verify(found[text[p]], runs, row, float(scores[row]))
        if self.phrases:
            self._find_phrases(found, hashed(words), bounds)
        return [sorted(f.values(), key=lambda leak: leak["item_id"]) for f in found]

    def _verify(self, found: dict[int, dict], runs: np.ndarray, row: int, score: float) -> None:
        own, item = self.hashes[self.starts[row] : self.ends[row]], int(self.ids[row])
        half = (len(own) + 1) // 2
        shares = [float(np.isin(np.unique(chained(part, self.rules.ngram)), runs).mean()) for part in (own[:half], own[half:])]
        if min(shares) >= self.rules.overlap and score > found.get(item, {"score": -1.0})["score"]:
            found[item] = {"item_id": item, "score": score, "question_overlap": shares[0], "answer_overlap": shares[1]}

    def _find_phrases(self, found: list[dict[int, dict]], hashes: np.ndarray, bounds: np.ndarray) -> None:
        """Add the short items whose words all stand in a text, one after the other."""
        for size, (phrases, rows) in self.phrases.items():
            runs = chained(hashes, size)
            first = np.searchsorted(phrases, runs)
            at = np.flatnonzero(phrases[np.minimum(first, len(phrases) - 1)] == runs)
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + size <= bounds[text + 1]
            for t, k in set(zip(text[whole].tolist(), first[at[whole]].tolist())):
                for row in rows[k : np.searchsorted(phrases, phrases[k], side="right")]:
                    item, score = int(self.ids[row]), float(self.own_scores[row])
                    if score > found[t].get(item, {"score": -1.0})["score"]:
                        found[t][item] = {"item_id": item, "score": score, "question_overlap": 1.0, "answer_overlap": 1.0}


def _indexes(items: DataFrame, rules: LeakRules) -> Iterator[ItemIndex]:
    """Indexes over all items, each built by one task from a bounded number of words.

    Only finished indexes reach the driver, one after the other.  Items without
    an id or without words are left out.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    words = items.agg(F.sum(F.size(F.split("text", "\\s+")))).first()[0] or 0
    parts = max(1, -(-words // rules.index_words))

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by([("item_id", "ascending"), ("text", "ascending")])
        texts = part["text"].combine_chunks()
        part = part.filter(pa.array(np.diff(_plain_words(texts)[1]) > 0))
        built = [pickle.dumps(ItemIndex(part["item_id"].to_pylist(), part["text"].to_pylist(), rules))] if len(part) else []
        return pa.table({"index": pa.array(built, pa.binary())})

    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    for row in stored(dealt.groupBy("part").applyInArrow(build, "index binary"), "item-indexes").toLocalIterator():
        yield pickle.loads(row["index"])


def leaked_items(text: Column, items: DataFrame, rules: LeakRules = LeakRules()) -> Column:
    """Array of the benchmark items that each text contains; empty for a null text."""
    context = items.sparkSession.sparkContext

    def search(index: ItemIndex) -> Column:
        shared = context.broadcast(index)

        @F.arrow_udf(LEAKS)
        def leaks(texts: pa.Array) -> pa.Array:
            found = [row for part in slices(texts) for row in shared.value.leaks(part)]
            return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                                       ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])))

        return leaks(text)

    return reduce(lambda a, b: F.concat(a, b), [search(i) for i in _indexes(items, rules)], F.array().cast(LEAKS))


def drop_leaking_documents(docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    name = free_name(docs, "leaks")
    return docs.withColumn(name, leaked_items(F.col("text"), items, rules)).where(F.size(name) == 0).drop(name)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored document and benchmark item found in it, with score and overlaps."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = documents(spark, tables_dir).select("doc_id", leaked_items(F.col("text"), items).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))
