"""Removal of every byte that lies in a long string occurring more than once in the corpus.

Equal strings of 400 bytes have equal contents, so also the same least hash of
their short substrings.  That value is a join key: neighbouring strings that
share it form a section, and only sections with the same key can have a string
in common.  Sections that occur twice as a whole are settled by their hash.

The different sections of one key are compared by suffix sorting.  Two suffixes
are compared through prefix polynomial hashes: a binary search finds how far
they agree, and the bytes confirm it.  A first sort, of what lies before the
shared substring, gives the places where common strings can begin; a second, of
the suffixes from those places on, puts the longest common ones side by side.

A key with many different sections would be too much for one task.  Its strings
are divided by how far into them the shared substring begins.  Strings of one
part have a longer substring in common, which is their new key.  A part that
occurs twice as a whole is settled, one whose key occurs nowhere else is done,
and few parts of a section are neither, so near copies stay a few rows each.
At the full length a part is one string and only counted.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cmp_to_key, lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents, stored
from tidings.llm.words import mixed, slices

LENGTH = 400
#: Bytes of the substrings that are keys: first those with the least hash, then longer ones that divide crowded keys.
SEEDS = (24, 305, 377, 395, LENGTH)
#: Most bytes of different sections that are sorted together; a key with more is divided.
KEY_BYTES = 128 << 10
BASE = 0x9E3779B97F4A7C15
WRAP = (1 << 64) - 1
PART_BYTES = 4 << 20
SECTIONS = ("key", "hash", "start", "end", "settled", "own_start", "own_end")


@lru_cache(None)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    powers = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        powers.append(np.multiply.accumulate(row))
    return powers[0], powers[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of some bytes, the empty one first."""
    size = 1 << max(12, int(len(data)).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size)[0][: len(data)], dtype=np.uint64)])


def substring_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the substring of ``length`` bytes at every position that has one."""
    count = max(0, len(prefixes) - length)
    size = 1 << max(12, int(len(prefixes)).bit_length())
    return mixed((prefixes[length : length + count] - prefixes[:count]) * _powers(size)[1][:count])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[: len(values) - done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - width + done], values[width - done :])


def _joined(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending starts of strings as covered intervals."""
    if not len(starts):
        return starts, starts
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    return starts[np.concatenate([[0], cut + 1])], starts[np.concatenate([cut, [len(starts) - 1]])] + LENGTH


def sections(text: bytes) -> dict[str, np.ndarray]:
    """The sections of one text and the intervals of the strings that it repeats itself.

    A section has its key, its hash, its start and end, and whether the text repeats all its strings itself.
    """
    data = np.frombuffer(text, np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return dict.fromkeys(SECTIONS, none)
    prefixes = prefix_hashes(data)
    strings = substring_hashes(prefixes, LENGTH)
    order = np.argsort(strings)
    same = strings[order[1:]] == strings[order[:-1]]
    own = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    keys = _sliding_least(substring_hashes(prefixes, SEEDS[0]), LENGTH - SEEDS[0] + 1)
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    end = np.concatenate([first[1:], [len(keys)]]) - 1 + LENGTH
    inverse = _powers(1 << max(12, int(len(prefixes)).bit_length()))[1]
    whole = mixed(mixed((prefixes[end] - prefixes[first]) * inverse[first]) + (end - first).astype(np.uint64))
    own_start, own_end = _joined(own)
    repeats = np.zeros(len(keys), bool)
    repeats[own] = True
    settled = np.logical_and.reduceat(repeats, first).astype(np.int64)
    return {"key": keys[first].view(np.int64), "hash": whole.view(np.int64), "start": first, "end": end, "settled": settled,
            "own_start": own_start, "own_end": own_end}


def divided(text: bytes, key: int, seed: int, longer: int) -> list[dict]:
    """Parts of a section whose strings all hold a substring of ``seed`` bytes with the hash ``key``.

    A part has neighbouring strings in which that substring first stands about
    equally far from the start, so they share one of ``longer`` bytes, the new
    key.  Equal strings come into parts with equal keys.  A part that the
    section repeats is listed once.
    """
    prefixes = prefix_hashes(np.frombuffer(text, np.uint8))
    places = np.flatnonzero(substring_hashes(prefixes, seed).view(np.int64) == key)
    starts = np.arange(len(text) - LENGTH + 1)
    place = places[np.searchsorted(places, starts)]
    width = LENGTH - longer + 1
    nearer = (place - starts) // width * width
    cut = np.flatnonzero((np.diff(place) != 0) | (np.diff(nearer) != 0)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(starts)]]) - 1
    keys = substring_hashes(prefixes, longer).view(np.int64)[(place - nearer)[first]]
    parts: dict[tuple[int, bytes], dict] = {}
    for k, a, b in zip(keys.tolist(), first.tolist(), (last + LENGTH).tolist()):
        part = text[a:b]
        parts.setdefault((k, part), {"key": k, "hash": xxhash.xxh3_64_intdigest(part) - (1 << 63), "start": a, "text": part})
    return list(parts.values())


class Suffixes:
    """Several texts whose suffixes and reversed prefixes can be compared in logarithmic time."""

    def __init__(self, texts: list[bytes]):
        self.bounds = np.cumsum([0, *map(len, texts)]).tolist()
        self.data = b"".join(texts)
        self.size = len(self.data)
        data = np.frombuffer(self.data, np.uint8)
        self.hashes = [memoryview(prefix_hashes(d)) for d in (data, data[::-1])]
        self.powers = memoryview(_powers(1 << max(12, self.size.bit_length()))[0])
        self.reversed = self.data[::-1]

    def common(self, a: int, b: int, most: int, back: bool = False) -> int:
        """How many bytes agree from positions a and b on (or before them), at most ``most``."""
        data = self.reversed if back else self.data
        hashes, powers = self.hashes[back], self.powers
        if back:
            a, b = self.size - a, self.size - b
        if a > b:
            a, b = b, a
        low, high = 0, 8
        while high < most and data[a : a + high] == data[b : b + high]:
            low, high = high, 4 * high
        if high >= most:
            if data[a : a + most] == data[b : b + most]:
                return most
            high = most - 1
        shift = powers[b - a]
        while low < high:
            middle = (low + high + 1) // 2
            if (hashes[a + middle] - hashes[a]) * shift & WRAP == (hashes[b + middle] - hashes[b]) & WRAP:
                low = middle
            else:
                high = middle - 1
        if data[a : a + low] != data[b : b + low]:  # a hash collision: compare the bytes themselves
            low = next(i for i in range(low) if data[a + i] != data[b + i])
        return low

    def sorted(self, places: list[tuple[int, int]], back: bool = False) -> tuple[list[tuple[int, int]], list[int]]:
        """Places (text, position) in the order of their suffixes, by merge sort, and how far neighbours agree."""
        data, last = (self.reversed, self.size) if back else (self.data, 0)
        room = lambda p: p[1] - self.bounds[p[0]] if back else self.bounds[p[0] + 1] - p[1]

        def agree(p: tuple[int, int], q: tuple[int, int]) -> int:
            return self.common(p[1], q[1], min(room(p), room(q)), back)

        def order(p: tuple[int, int], q: tuple[int, int]) -> int:
            n = agree(p, q)
            if n == min(room(p), room(q)):
                return room(p) - room(q)
            return data[abs(last - p[1]) + n] - data[abs(last - q[1]) + n]

        places = sorted(places, key=cmp_to_key(order))
        return places, [agree(p, q) for p, q in zip(places, places[1:])]


def _extents(agreeing: list[int], least: list[int]) -> list[set[int]]:
    """For each sorted place, the different lengths, from its own least one, to which it agrees with any other place."""
    found: list[set[int]] = [set() for _ in range(len(agreeing) + 1)]
    for step in (1, -1):
        lengths = agreeing[::step]
        open_: list[int] = []  # ascending lengths to which the next place agrees with earlier ones
        for i, n in enumerate(lengths):
            while open_ and open_[-1] >= n:
                open_.pop()
            open_.append(n)
            place = i + 1 if step == 1 else len(agreeing) - i - 1
            found[place].update(open_[bisect_left(open_, least[place]) :])
    return found


def common_strings(texts: list[bytes], key: int, seed: int = SEEDS[0]) -> list[tuple[int, int, int]]:
    """Intervals (text, start, end) of the strings that also occur elsewhere in the texts of one key."""
    own = Suffixes(texts)
    seeds = []
    for i, text in enumerate(texts):
        hashes = substring_hashes(prefix_hashes(np.frombuffer(text, np.uint8)), seed).view(np.int64)
        seeds += [(i, own.bounds[i] + int(p)) for p in np.flatnonzero(hashes == key)]
    longest = lambda agreeing: [max(a, b) for a, b in zip([0, *agreeing], [*agreeing, 0])]
    ahead, agreeing = own.sorted(seeds)
    reach = dict(zip(ahead, longest(agreeing)))
    before, agreeing = own.sorted(seeds, back=True)
    starts = sorted({(i, p - n) for (i, p), lengths in zip(before, _extents(agreeing, [LENGTH - reach[s] for s in before])) for n in lengths})
    places, agreeing = own.sorted(starts)
    found: list[tuple[int, int, int]] = []
    for (i, p), n in sorted(zip(places, longest(agreeing))):
        start = p - own.bounds[i]
        if n >= LENGTH and found and found[-1][0] == i and start <= found[-1][2]:
            found[-1] = (i, found[-1][1], max(found[-1][2], start + n))
        elif n >= LENGTH:
            found.append((i, start, start + n))
    return found


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def _sections(texts: pa.Array) -> pa.Array:
    rows = [sections(t) for part in slices(texts, PART_BYTES) for t in _bytes(part)]
    return pa.StructArray.from_arrays([pa.array([r[n] for r in rows], pa.list_(pa.int64())) for n in SECTIONS], list(SECTIONS))


def _zipped(texts: pa.Array) -> pa.Array:
    return pa.array([zstandard.compress(t, 3) for t in _bytes(texts)], pa.binary())


def _cut(zipped: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for z, start, end in zip(zipped, starts, ends):
        text = zstandard.decompress(z.as_py())
        rows.append([text[a:b] for a, b in zip(start.as_py(), end.as_py())])
    return pa.array(rows, pa.list_(pa.binary()))


def _divided(texts: pa.Array, keys: pa.Array, seeds: pa.Array, longer: pa.Array) -> pa.Array:
    rows = [divided(*(x.as_py() for x in row)) for row in zip(texts, keys, seeds, longer)]
    return pa.array(rows, pa.list_(pa.struct([("key", pa.int64()), ("hash", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])))


def _compared(keys: pa.Array, texts: pa.Array, seeds: pa.Array) -> pa.Array:
    rows = [[{"text": i, "start": a, "end": b} for i, a, b in common_strings(t.as_py(), k.as_py(), s.as_py())]
            for k, t, s in zip(keys, texts, seeds)]
    return pa.array(rows, pa.list_(pa.struct([("text", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])))


def _left_over(zipped: pa.Array, gone: pa.Array) -> pa.Array:
    rows = []
    for z, spans in zip(zipped, gone):
        text, kept, at, removed = zstandard.decompress(z.as_py()), [], 0, 0
        last = -1
        for a, b in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
            removed += a > last
            kept.append(text[at:a])
            at = last = max(at, b)
        kept = b"".join([*kept, text[at:]])
        rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": removed, "kept": kept})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _arrow(function, kind: str, *columns: str | Column) -> Column:
    return F.arrow_udf(function, kind)(*columns)


def _compared_sections(pieces: DataFrame, seed: int) -> DataFrame:
    """Intervals (doc_id, version, start, end) of the strings that sections of one key have in common."""
    groups = pieces.groupBy("key").agg(F.collect_list(F.struct("doc_id", "version", "first", "text")).alias("g"))
    places = F.transform("g", lambda g: F.struct(g["doc_id"], g["version"], g["first"]))
    found = groups.select(places.alias("g"), F.explode(_arrow(
        _compared, "array<struct<text:int,start:bigint,end:bigint>>", F.col("key"), F.col("g.text"), F.lit(seed))).alias("s"))
    return found.select(F.get("g", F.col("s.text")).alias("g"), "s").select(
        "g.doc_id", "g.version", (F.col("g.first") + F.col("s.start")).alias("start"), (F.col("g.first") + F.col("s.end")).alias("end"))


def _common_strings(pieces: DataFrame) -> list[DataFrame]:
    """Intervals of the strings that different sections have in common.

    ``pieces`` has one row per different section: ``key``, ``crowded`` (whether
    the key has too many), ``doc_id``, ``version``, ``first`` (its start) and ``text``.
    """
    found = [stored(_compared_sections(pieces.where("not crowded"), SEEDS[0]), "common-strings")]
    for seed, longer in pairwise(SEEDS):
        pieces = pieces.where("crowded")
        if pieces.isEmpty():
            break
        parts = stored(pieces.select("doc_id", "version", "first", F.explode(_arrow(
            _divided, "array<struct<key:bigint,hash:bigint,start:bigint,text:binary>>", F.col("text"), F.col("key"), F.lit(seed), F.lit(longer))).alias("s")).select(
            "doc_id", "version", (F.col("first") + F.col("s.start")).alias("first"), "s.key", "s.hash", "s.text"), "divided-sections")
        contents = stored(parts.groupBy("key", "hash").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "first")).alias("at"), F.first(F.length("text")).alias("size")), "divided-contents")
        found.append(parts.join(contents.where("n > 1").select("key", "hash"), ["key", "hash"]).select(
            "doc_id", "version", F.col("first").alias("start"), (F.col("first") + F.length("text")).alias("end")))
        if longer == LENGTH:
            break
        shared = contents.groupBy("key").agg(F.count("*").alias("m"), (F.sum("size") > KEY_BYTES).alias("crowded")).where("m > 1").select("key", "crowded")
        one_each = contents.join(shared, "key").select("key", "crowded", "at.version", "at.first")
        # One copy of each section came here, so version and start name it.
        pieces = stored(parts.join(one_each, ["key", "version", "first"]).select(
            "key", "crowded", "doc_id", "version", "first", "text"), "crowded-sections")
        found.append(stored(_compared_sections(pieces.where("not crowded"), longer), "common-strings"))
    return found


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    A byte goes when a string of 400 bytes around it also starts anywhere else,
    in another row or the same one; no copy stays.  A null text is empty.
    Repeated rows are copies of each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("version"))
    kind = "struct<" + ",".join(f"{n}:array<bigint>" for n in SECTIONS) + ">"
    found = stored(docs.select("doc_id", "version", _arrow(_sections, kind, "text").alias("s")).select("doc_id", "version", "s.*"), "sections")
    parts = found.select("doc_id", "version", F.explode(F.arrays_zip("key", "hash", "start", "end", "settled")).alias("s")).select("doc_id", "version", "s.*")
    contents = stored(parts.groupBy("hash", "key").agg(
        F.count("*").alias("n"), F.min("settled").alias("settled"), F.min(F.struct("doc_id", "version", "start", "end")).alias("at")), "contents")
    whole = parts.join(contents.where("n > 1").select("hash", "key"), ["hash", "key"]).select("doc_id", "version", "start", "end")

    # Keys with different sections: one copy of each is cut out and compared with the others.
    shared = contents.groupBy("key").agg(
        F.count("*").alias("m"), F.max(F.expr("n = 1 and settled = 0")).alias("open"),
        (F.sum(F.col("at.end") - F.col("at.start")) > KEY_BYTES).alias("crowded")).where("m > 1 and open").select("key", "crowded")
    wanted = contents.join(shared, "key").select("key", "crowded", "at.*").groupBy("doc_id", "version").agg(
        *(F.collect_list(c).alias(c) for c in ("key", "crowded", "start", "end")))
    zipped = docs.select("doc_id", "version", _arrow(_zipped, "binary", "text").alias("zipped"))
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))
    # Of repeated rows any one will do.
    sources = zipped.alias("z").join(wanted.alias("w"), same("z", "w")).select("w.*", "zipped").dropDuplicates(["doc_id", "version"])
    cut = sources.select("doc_id", "version", "key", "crowded", F.col("start").alias("first"), _arrow(_cut, "array<binary>", "zipped", "start", "end").alias("text"))
    pieces = stored(cut.select("doc_id", "version", F.explode(F.arrays_zip("key", "crowded", "first", "text")).alias("s"))
                    .select("doc_id", "version", "s.*"), "different-sections")
    common = reduce(DataFrame.union, _common_strings(pieces))

    own = found.select("doc_id", "version", F.explode(F.arrays_zip("own_start", "own_end")).alias("s")).select("doc_id", "version", "s.*")
    gone = stored(whole.union(common).union(own).distinct().groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "end")).alias("gone")), "repeated-intervals")
    left = zipped.alias("z").join(gone.alias("g"), same("z", "g"), "left").select("z.doc_id", "zipped", "gone")
    return left.select("doc_id", _arrow(_left_over, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>", "zipped", "gone")
                       .alias("s")).select("doc_id", "s.*")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document, as counts and a digest."""
    return remove_repeated_strings(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
