"""Constant-time lookups in small dictionaries, as literal expressions.

A Spark map is searched linearly, so one large map literal costs one string
comparison per entry for every token.  Instead the entries are spread over
hash buckets: an array of small maps indexed by ``pmod(crc32(key), B)``.
CRC-32 of the UTF-8 bytes is the same in Spark and in Python's ``zlib``, so
the buckets are laid out on the driver without running a job.  Each
token costs one hash and a comparison or two, the lookup runs inside the
executor JVM, needs no join or shuffle, and works the same on a stream.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F



def _bucket_count(n: int) -> int:
    size = 1
    while size < n:
        size *= 2
    return size


def bucket_of(key: str, buckets: int) -> int:
    """The bucket of ``key``: CRC-32 of its UTF-8 bytes modulo ``buckets``."""
    return zlib.crc32(key.encode("utf-8")) % buckets


def bucket_column(key: Column, buckets: int) -> Column:
    """The same bucket computed by Spark for a string column."""
    return F.pmod(F.crc32(F.encode(key, "UTF-8")), F.lit(buckets))


def literal_array(values: Sequence[object], value_type: str) -> Column:
    """An array literal of any length; the optimizer folds its one JSON string once."""
    return F.from_json(F.lit(json.dumps(list(values), allow_nan=False)), f"array<{value_type}>")


class LiteralLookup:
    """Key to value lookup built from ``(key, value)`` pairs.

    ``value_type`` is the SQL type of the values, e.g. ``struct<p:int,t:string>``;
    values are plain Python data of that shape (dicts for structs).  The bucket
    array travels in the plan as one JSON string that the optimizer folds into
    a single literal, so the plan stays small however many entries there are.
    """

    def __init__(self, spark: SparkSession, entries: Sequence[tuple[str, object]], value_type: str):
        self.value_type = value_type
        self.size = len(entries)
        keys = [k for k, _ in entries]
        if len(set(keys)) != len(keys):
            raise ValueError("lookup keys must be unique")
        self.buckets = _bucket_count(max(1, len(entries) // 2)) if entries else 1
        grouped: list[dict[str, object]] = [{} for _ in range(self.buckets)]
        for key, value in entries:
            grouped[bucket_of(key, self.buckets)][key] = value
        self._json = json.dumps(grouped, allow_nan=False)
        self._type = f"array<map<string,{value_type}>>"
        self._table: Column | None = None

    def table(self) -> Column:
        """The bucket array as one literal expression, built once per lookup."""
        if self._table is None:
            self._table = F.from_json(F.lit(self._json), self._type)
        return self._table

    def get(self, key: Column) -> Column:
        """The value for ``key``, or null when absent (also for a null key)."""
        bucket = F.get(self.table(), bucket_column(key, self.buckets).cast("int"))
        return F.try_element_at(bucket, key)
