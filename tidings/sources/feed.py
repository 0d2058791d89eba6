"""Raw feed records: validation, decoding and ingestion into a post table.

A record is a usable post when its value is a JSON object whose ``text`` is a
JSON string (an empty string counts).  Everything else - truncated JSON, blank
lines, ``null``, arrays, bare text, limit or delete notices, a ``text`` that is
null, a number or a structure - is rejected and kept apart with its raw value.
Parsing uses Spark's VARIANT type, which, unlike a schema-driven JSON read,
never turns a number into text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

POST_COLUMNS = ("post_id", "text", "lang", "user_location")

#: Tables that the ingest writes, without the ``seq_block`` of their folders.
INGESTED_SCHEMA = "seq bigint, post_id bigint, text string, lang string, user_location string, received_at timestamp"
QUARANTINE_SCHEMA = "seq bigint, value string, received_at timestamp"


#: Accept objects that repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_json(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: a VARIANT list that starts with the JSON document in ``text_col``, null unless the whole text is one.

    The parser stops after the first value, so text behind a document would pass
    unnoticed.  Each document is therefore parsed once, in a list that ends with
    the text's own hash: whatever ends the list early leaves the hash out.
    The setting for repeated keys stays on in the session, because the
    expression is evaluated when the result is used.
    """
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    mark = F.xxhash64(text_col)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(","), mark.cast("string"), F.lit("]")))
    # Going through a list of one keeps the optimizer from copying the parse into every use.
    parsed = df.withColumn(out, F.explode(F.array(listed)))
    return parsed.withColumn(out, F.when(F.try_variant_get(out, "$[1]", "bigint") == mark, F.col(out)))


def _typed(parsed: str, path: str, kinds: list[str], target: str) -> Column:
    """The value at ``path`` cast to ``target`` when its JSON type is one of ``kinds``."""
    value = F.try_variant_get(F.col(parsed), path, "variant")
    return F.when(F.schema_of_variant(value).isin(kinds), F.try_variant_get(F.col(parsed), path, target))


def decode_feed(feed: DataFrame, value_col: str = "value", more: dict[str, str] | None = None) -> DataFrame:
    """Add ``accepted`` and the decoded post fields to every feed row.

    ``more`` names further text fields with their paths, such as
    ``{"author": "user.screen_name"}``.

    ``post_id`` is the top-level ``id`` when it is a JSON integer; ``text``,
    ``lang`` and ``user_location`` (``user.location``) are kept only when they
    are JSON strings.
    """
    decoded = with_json(feed, value_col, "_json").select(
        *[F.col(c) for c in feed.columns],
        _typed("_json", "$[0].id", INTEGER_TYPES, "bigint").alias("post_id"),
        _typed("_json", "$[0].text", ["STRING"], "string").alias("text"),
        _typed("_json", "$[0].lang", ["STRING"], "string").alias("lang"),
        _typed("_json", "$[0].user.location", ["STRING"], "string").alias("user_location"),
        *[_typed("_json", f"$[0].{path}", ["STRING"], "string").alias(name) for name, path in (more or {}).items()],
    )
    return decoded.withColumn("accepted", F.col("text").isNotNull())


def parse_posts(feed: DataFrame) -> DataFrame:
    """Usable posts with ``seq``, ``post_id``, ``text``, ``lang`` and ``user_location``; repeats kept."""
    return decode_feed(feed).filter("accepted").select("seq", *POST_COLUMNS, "received_at")


def drop_malformed(feed: DataFrame) -> DataFrame:
    """Rejected feed rows with their ``seq`` and raw ``value``, unchanged; repeats kept."""
    return decode_feed(feed).filter(~F.col("accepted")).select("seq", "value")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


#: Sequence numbers in one folder of an ingested table.
SEQ_BLOCK = 10_000_000


def append_new_seqs(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` whose ``seq`` is not yet stored at ``path``.

    This is an insert-if-absent merge: a rerun over the same input adds
    nothing, and no stored file is ever rewritten or deleted.  Rows are kept in
    folders by range of ``seq``, and only the ranges of new rows are read.
    """
    spark = df.sparkSession
    blocked = df.withColumn("seq_block", F.floor(F.col("seq") / SEQ_BLOCK))
    if path_exists(spark, path):
        blocks = [row["seq_block"] for row in blocked.select("seq_block").distinct().collect()]
        stored = spark.read.schema("seq bigint, seq_block bigint").parquet(path).where(F.col("seq_block").isin(blocks))
        blocked = blocked.join(stored.select("seq"), "seq", "left_anti")
    blocked.write.mode("append").partitionBy("seq_block").parquet(path)


def ingest_feed(feed: DataFrame, posts_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write one post per accepted ``seq`` and one quarantine row per rejected ``seq``.

    Rows repeating a ``seq`` are copies of one delivery, so one is kept.  The
    records are decoded once, for both tables.
    """
    spark = feed.sparkSession
    decoded = decode_feed(feed.select("seq", "received_at", "value"))
    rejected_value = F.when(~F.col("accepted"), F.col("value")).alias("value")
    single = decoded.select("seq", *POST_COLUMNS, "received_at", "accepted", rejected_value).dropDuplicates(["seq", "accepted"]).persist()
    try:
        append_new_seqs(single.where("accepted").drop("accepted", "value"), posts_path)
        append_new_seqs(single.where("NOT accepted").select("seq", "value", "received_at"), quarantine_path)
    finally:
        single.unpersist()
    return (spark.read.schema(INGESTED_SCHEMA).parquet(posts_path).drop("seq_block"),
            spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).drop("seq_block"))
