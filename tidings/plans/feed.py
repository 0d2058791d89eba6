"""Feed jobs: validation, ingestion, and the client relay of cleaned lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.posts import region_column
from tidings.plans.sql_common import FEED_DECODED, scored_over
from tidings.session import run_folder
from tidings.sources import feed as feed_ops
from tidings.sources.relay import encode_line, write_lines
from tidings.sources.tables import TableSet


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feed records decoded to post id, text, language and profile location."""
    posts = feed_ops.parse_posts(TableSet(spark, tables_dir).feed_json)
    return posts.select("seq", "post_id", "text", "lang", "user_location")


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records that are not usable posts, with their raw value."""
    return feed_ops.drop_malformed(TableSet(spark, tables_dir).feed_json)


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated post table, one row per accepted sequence number; rejects go to a quarantine table."""
    folder = run_folder(spark, "feed_ingest")
    posts, _ = feed_ops.ingest_feed(TableSet(spark, tables_dir).feed_json, f"{folder}/posts", f"{folder}/quarantine")
    return posts.select("seq", "post_id", "text", "lang", "user_location", "received_at")


def national_relay_lines(feed: DataFrame) -> DataFrame:
    """Cleaned text of every accepted English feed record, repeats included."""
    posts = feed_ops.parse_posts(feed)
    return posts.filter(F.col("lang") == "en").select("seq", encode_line(F.col("text"), F.lit(None)).alias("line"))


def regional_relay_lines(feed: DataFrame, regions) -> DataFrame:
    """Cleaned, region-tagged text of accepted English records whose location resolves."""
    posts = feed_ops.parse_posts(feed).filter((F.col("lang") == "en") & F.col("user_location").isNotNull())
    located = posts.select("seq", "text", region_column(F.col("user_location"), regions).alias("region"))
    located = located.filter(F.col("region").isNotNull())
    return located.select("seq", "region", encode_line(F.col("text"), F.col("region")).alias("line"))


def national_feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client relay for the national job: lines written to a text folder, one post per line."""
    lines = national_relay_lines(TableSet(spark, tables_dir).feed_json)
    path = run_folder(spark, "national_feed_relay")
    write_lines(lines, path)
    return lines


def regional_feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client relay for the regional job: tagged lines written to a text folder."""
    tables = TableSet(spark, tables_dir)
    lines = regional_relay_lines(tables.feed_json, tables.regions)
    path = run_folder(spark, "regional_feed_relay")
    write_lines(lines, path)
    return lines


# Relational statements of the feed jobs, in DuckDB SQL.
PARSE_POSTS_SQL = "SELECT seq, post_id, text, lang, user_location FROM (" + FEED_DECODED + ") WHERE accepted"

DROP_MALFORMED_SQL = "SELECT seq, value FROM (" + FEED_DECODED + ") WHERE NOT accepted"

FEED_INGEST_SQL = ("SELECT DISTINCT seq, post_id, text, lang, user_location, received_at FROM ("
                   + FEED_DECODED + ") WHERE accepted")

_CLEAN = ("regexp_replace(regexp_replace(text, '[^A-Za-z#\\[" + "\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}"
          "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]', '', 'g'), "
          "'[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}"
          "\\x{205F}\\x{3000}]+', ' ', 'g')")

NATIONAL_FEED_RELAY_SQL = ("SELECT seq, " + _CLEAN + " AS line FROM (" + FEED_DECODED
                           + ") WHERE accepted AND lang = 'en'")

REGIONAL_FEED_RELAY_SQL = scored_over(
    "SELECT seq AS post_id, received_at AS ts, text, lang, user_location, CAST(NULL AS VARCHAR) AS tag FROM ("
    + FEED_DECODED + ") WHERE accepted AND lang = 'en' AND user_location IS NOT NULL") + """
SELECT b.post_id AS seq, r.region, b.clean || ' [' || r.region || ']' AS line
FROM base b JOIN post_region r ON b.rid = r.rid
"""
