"""Documents whose word n-grams nearly agree, without comparing all pairs.

A document is the set of its shingles (runs of a few words).  The shingle hashes are dealt
into parts, and each part keeps the XOR of its hashes: a parity sketch, in
which a shingle that two documents share leaves no difference.  Two sets that
differ in d shingles differ in at most d parts, and in at most d bits of a
shorter sketch that toggles one bit per shingle.  The similarity asked for
bounds d, so with more parts than that some must agree, and documents are
joined on those (the pigeonhole principle), within bands of similar size.

There are more parts than needed.  Each document may therefore leave out its
most frequent ones, such as those made up of a passage that many documents
share, and still has one in common with every similar document.

Candidates are verified on the full shingle sets.  First every document is
compared with one leader per agreeing part, which links most groups without
listing their pairs; then documents with an agreeing part that are still in
different components are compared as well, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.components import components
from tidings.llm.frames import documents, free_name, sent_if_small, stored
from tidings.llm.words import chained, hashed, mixed, release_memory, slices, split_words

#: Words in a shingle and least similarity in percent, unless a caller asks for others.
SHINGLE = 4
SIMILARITY = 85
#: Upper size of each band over its lower size, and parts to spare for each one that may differ.
BAND = 1.7
SPARE = 0.25
#: More bands than any text can fill.
BANDS = 64
#: Numbers of 64 bits in the short sketch.
SKETCH = 8
SKETCHED = "struct<n_shingles:bigint,low:bigint,high:bigint,bits:array<bigint>>"


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one none."""
    words, bounds = split_words(texts)
    hashes = hashed(words)
    runs = chained(hashes, shingle)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= shingle:
            sets.append(np.unique(runs[start : end - shingle + 1]))
        else:
            sets.append(chained(hashes[start:end], end - start) + np.uint64(end - start) if end > start else runs[:0])
    return sets


def most_different(size: int, similarity: int = SIMILARITY) -> int:
    """Largest symmetric difference of two similar sets with at most ``size`` elements each."""
    return 2 * size * (100 - similarity) // (100 + similarity)


def left_out(band: int, similarity: int = SIMILARITY) -> int:
    """How many parts of a set in this band may be left out."""
    return int(SPARE * most_different(int(np.ceil(BAND ** (band + 1))), similarity))


def part_keys(shingles: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Parities of one set's parts, hashed with band and part; the last 6 bits are the band.

    Keys take 7 of 8 bytes, which makes shuffles smaller.  Unlike parts with
    equal keys only add candidates, which are verified.
    In a band that two similar sets share, more parts agree than may be left out.
    """
    size = len(shingles)
    keys = [np.zeros(0, np.uint64)]
    band = int(np.log(max(size, 1)) / np.log(BAND))
    for b in count(band):  # a larger partner may lie in a later band
        low, high = int(np.ceil(BAND**b)), int(np.ceil(BAND ** (b + 1)))
        if not size or size * 100 < similarity * low:
            break
        parts = np.uint64(most_different(high, similarity) + 1 + left_out(b, similarity))
        part = shingles % parts
        order = np.argsort(part, kind="stable")
        filled, starts = np.unique(part[order], return_index=True)
        parity = np.zeros(int(parts), np.uint64)
        parity[filled.astype(np.int64)] = np.bitwise_xor.reduceat(mixed(shingles[order]), starts)
        hashes = mixed(parity + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(b << 32)))
        keys.append(hashes >> np.uint64(8) & ~np.uint64(BANDS - 1) | np.uint64(b))
    return np.concatenate(keys)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each of the sketch's bits."""
    place = mixed(shingles + np.uint64(1)) % np.uint64(64 * SKETCH)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=64 * SKETCH) & 1 == 1).view(np.int64)


def _sketched(shingle: int) -> Callable[[pa.Array], pa.Array]:
    def sketched(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts):
            for s in shingle_sets(part, shingle):
                # Two independent sums identify the set, so equal sets need no comparison.
                rows.append({"n_shingles": len(s), "low": int(mixed(s).sum().view(np.int64)), "high": int(mixed(~s).sum().view(np.int64)),
                             "bits": bit_sketch(s)})
            release_memory()
        return pa.array(rows, pa.struct([("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bits", pa.list_(pa.int64()))]))

    return sketched


def _keys(shingle: int, similarity: int) -> Callable[[pa.Array], pa.Array]:
    def keys(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts):
            rows += [part_keys(s, similarity).view(np.int64) for s in shingle_sets(part, shingle)]
            release_memory()
        return pa.array(rows, pa.list_(pa.int64()))

    return keys


def _packed_set(shingle: int) -> Callable[[pa.Array], pa.Array]:
    def packed(texts: pa.Array) -> pa.Array:
        sets = []
        for part in slices(texts):
            sets += [s.tobytes() for s in shingle_sets(part, shingle)]
            release_memory()
        return pa.array(sets, pa.binary())

    return packed


def _similar(similarity: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= similarity * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return similar


def _may_be_similar(a: str, b: str, similarity: int) -> Column:
    """Whether sizes and short sketches of two rows allow the similarity asked for."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SKETCH)), F.lit(0))
    return (100 * F.least(n_a, n_b) >= similarity * F.greatest(n_a, n_b)) & (
        (100 + similarity) * differ <= (100 - similarity) * (n_a + n_b))


def _verified(pairs: DataFrame, docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets are similar."""
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    sets = stored(docs.join(sent_if_small(ids), "doc_id").select("doc_id", F.arrow_udf(_packed_set(shingle), "binary")("text").alias("shingles")).distinct(), "shingle-sets")
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))
    return stored(joined.where(F.arrow_udf(_similar(similarity), "boolean")("left", "right")).select("a", "b"), "similar-pairs")


def _agreeing(docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Rows (doc_id, key) of the parts in which different sets agree, without the most frequent ones of each set.

    The keys of all parts take about as much room as the texts, so they go
    straight from the texts into the shuffle and are not stored before it.
    """
    parts = docs.select("doc_id", F.explode(F.arrow_udf(_keys(shingle, similarity), "array<bigint>")("text")).alias("key"))
    common = parts.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    band = F.col("key").bitwiseAND(BANDS - 1)
    place = F.row_number().over(Window.partitionBy("doc_id", band).orderBy(F.desc("n"), "key"))
    may_go = F.array(*[F.lit(left_out(b, similarity)) for b in range(BANDS)])
    return stored(common.withColumn("place", place).where(F.col("place") > F.get(may_go, band.cast("int"))).select("doc_id", "key"), "agreeing-parts")


def similar_components(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``docs`` has ``doc_id`` and ``text``.  Documents are linked when their
    sets of ``shingle``-word runs have a Jaccard similarity of at least
    ``similarity`` percent (1 to 100); the component is named by the smallest
    id that links reach.  A document without words is linked with nothing.
    Rows that share an id count as one document for linking; rows without an
    id are linked with nothing and get a null component.
    """
    if shingle < 1 or not 1 <= similarity <= 100:
        raise ValueError("shingle must be at least 1 and similarity from 1 to 100")
    docs = docs.select(F.col("doc_id"), "text")
    found = stored(docs.select("doc_id", F.arrow_udf(_sketched(shingle), SKETCHED)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    named = found.where("doc_id is not null and n_shingles > 0")
    digest = ["n_shingles", "low", "high"]
    firsts = stored(named.groupBy(*digest).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-sets")
    copied = stored(firsts.where("copies > 1"), "copied-sets")
    repeats = stored(named.join(copied, digest).where("doc_id != first").select("doc_id", "first"), "repeats")

    repeated = sent_if_small(stored(repeats.select("doc_id").distinct(), "repeated-ids"))
    sets = named.join(repeated, "doc_id", "left_anti")
    agreeing = _agreeing(docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti"), shingle, similarity)
    originals = docs.join(sent_if_small(stored(agreeing.select("doc_id").distinct(), "candidates")), "doc_id", "left_semi")
    sketches = sets.select("doc_id", "n_shingles", "bits")

    # The leader of a part is the set with the most copies, which is likely to be the text the others were made from.
    weights = agreeing.join(copied.select(F.col("first").alias("doc_id"), "copies"), "doc_id", "left")
    leaders = stored(weights.groupBy("key").agg(
        F.max_by("doc_id", F.struct(F.coalesce("copies", F.lit(1)), -F.col("doc_id"))).alias("leader"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "leaders")
    to_leader = stored(agreeing.join(leaders, "key").where("doc_id != leader").select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct(), "leader-pairs")
    left, right = sketches.alias("l"), sketches.alias("r")
    likely = to_leader.join(left, F.col("a") == F.col("l.doc_id")).join(right, F.col("b") == F.col("r.doc_id")).where(_may_be_similar("l", "r", similarity))
    links = _verified(likely, originals, shingle, similarity)

    # What is left to compare: documents that share a part but not yet a component.
    own = components(links)
    placed = stored(agreeing.join(own, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    split = placed.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c != d").select("key")
    open_parts = stored(placed.join(split, "key").join(leaders, "key").join(sketches, "doc_id"), "open-parts")
    main = open_parts.where("doc_id = leader").select("key", F.col("component").alias("main"))
    apart = open_parts.join(main, "key").where("component != main")
    across = apart.alias("l").join(open_parts.alias("r"), (F.col("l.key") == F.col("r.key")) & (
        F.col("l.component") != F.col("r.component")) & _may_be_similar("l", "r", similarity))
    more = _verified(across.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")), originals, shingle, similarity)

    everything = links.union(more).union(repeats.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    component = components(everything)
    return found.join(component, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_per_component(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    A document is told by its id and a hash of its text, so different texts
    that share an id are different documents.  Of rows equal in both one is
    kept; rows without an id all stay.
    """
    row = free_name(docs, "row_hash")
    columns = docs.columns
    docs = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    rows = stored(docs.select(F.col(row).alias("row"), F.col("doc_id").alias("id")).where("row is not null"), "row-ids")
    repeated = stored(rows.groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select(F.col("row").alias(row)), "repeated-rows")
    # Copies are dropped where they are read, before one row is left of all, so many of them do not meet in one task.
    once = docs.join(sent_if_small(repeated), row, "left_anti").unionByName(
        docs.join(sent_if_small(repeated), row, "left_semi").dropDuplicates([row]))

    found = similar_components(once.select(F.col(row).alias("doc_id"), "text"), shingle, similarity)
    linked = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("row"), F.col("component_id").alias("component")), "linked-rows")
    members = stored(linked.union(linked.select("component", "component").distinct()), "members")
    first = F.min(F.struct("id", "row"))
    kept = stored(rows.join(sent_if_small(members), "row").groupBy("component").agg(first.alias("first")).select("first.row"), "kept-rows")
    dropped = stored(members.join(sent_if_small(kept), "row", "left_anti").select(F.col("row").alias(row)), "near-duplicates")
    return once.join(sent_if_small(dropped), row, "left_anti").select([F.col(f"`{c}`") for c in columns])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every stored document."""
    return similar_components(documents(spark, tables_dir))
