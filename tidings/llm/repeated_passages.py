"""Removal of passages that repeat across documents, by runs of sentences.

From the start of every sentence a run reaches forward, and from its end
another one back, over a fixed number of words; the sentence where a run stops
may be cut.  A longer sentence is a run of its own.  So every whole sentence of
a passage of twice that length lies in a run inside the passage, wherever the
passage begins and ends.  Runs are hashed and joined over the whole corpus.
The first place of each run stays, and a sentence that lies whole in any later
copy of a run goes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents, stored

#: Words in a run, half of the shortest passage that counts as repeated.
RUN_WORDS = 25
#: A sentence with the white space after it.
SENTENCE = re.compile(r"[^\n]+?(?:(?<=[.!?])\s+|\n\s*|\Z)|\s+")


def sentences(text: str) -> list[str]:
    """The text cut after sentence ends and line breaks; joined, the parts give the text again."""
    return SENTENCE.findall(text)


def runs(text: str) -> dict[str, np.ndarray]:
    """Distinct runs of a text: hash, first whole sentence and the one after the last whole one."""
    parts = [s.split() for s in sentences(text)]
    words = [w for part in parts for w in part]
    ends = np.cumsum([0, *map(len, parts)])  # sentence i has the words ends[i]:ends[i + 1]
    from_start, to_end = ends[:-1], ends[1:]
    length = np.maximum(to_end - from_start, RUN_WORDS)
    spans = np.unique(np.concatenate([np.stack([from_start, from_start + length], 1), np.stack([to_end - length, to_end], 1)]), axis=0)
    spans = spans[(spans[:, 0] >= 0) & (spans[:, 1] <= len(words))]
    first, after = np.searchsorted(ends, spans[:, 0]), np.searchsorted(ends, spans[:, 1], side="right") - 1
    return {"run": np.array([xxhash.xxh3_64_intdigest(" ".join(words[a:b])) for a, b in spans.tolist()], np.uint64).view(np.int64),
            "start": first.astype(np.int32), "end": after.astype(np.int32)}


def _runs(texts: pa.Array) -> pa.Array:
    return pa.array([runs(t.as_py() or "") for t in texts],
                    pa.struct([("run", pa.list_(pa.int64())), ("start", pa.list_(pa.int32())), ("end", pa.list_(pa.int32()))]))


def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for text, start, end in zip(texts, starts, ends):
        parts = sentences(text.as_py() or "")
        gone = np.zeros(len(parts) + 1, np.int64)
        np.add.at(gone, start.as_py() or [], 1)
        np.add.at(gone, end.as_py() or [], -1)
        keep = np.cumsum(gone)[:-1] == 0
        rows.append({"text": "".join(p for p, k in zip(parts, keep) if k), "n_sentences": len(parts), "n_removed": int((~keep).sum())})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_sentences", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_sentences`` and ``n_removed`` of every row of ``docs``.

    Order of places is by document id, then by the text's hash and position.
    Repeated rows count as one document and lose the same sentences.  A null
    text is empty.  A sentence that a passage holds only in part stays.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.hash("text").alias("version"))
    spans = F.arrow_udf(_runs, "struct<run:array<bigint>,start:array<int>,end:array<int>>")("text")
    places = stored(docs.select("doc_id", "version", spans.alias("s")).select("doc_id", "version", "s.*"), "runs").select(
        "doc_id", "version", F.explode(F.arrays_zip("run", "start", "end")).alias("s")).select("doc_id", "version", "s.*")
    place = F.struct("doc_id", "version", "start")
    repeated = stored(places.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first != last").select("run", "first"), "repeated-runs")
    later = places.join(repeated, "run").where(place != F.col("first"))
    gone = stored(later.groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "later-copies")
    matched = docs.alias("d").join(gone.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (
        F.col("d.version") == F.col("g.version")), "left").select("d.doc_id", "text", "starts", "ends")
    left = F.arrow_udf(_without, "struct<text:string,n_sentences:bigint,n_removed:bigint>")("text", "starts", "ends")
    return matched.select("doc_id", left.alias("s")).select("doc_id", "s.*")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document without the passages that an earlier place already has."""
    return remove_repeated_passages(documents(spark, tables_dir))
