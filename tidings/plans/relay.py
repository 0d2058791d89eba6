"""Relay line jobs: encoding the post feed and decoding region tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import split_tokens
from tidings.operators.aggregates import fill_region_grid, polarity_totals
from tidings.operators.dictionaries import Lexicon, Topics
from tidings.operators.posts import region_column
from tidings.operators.sentiment import polarity, with_compound
from tidings.plans.sql_common import GRID_TEMPLATE, RELAY_SOURCE, SCORED_POSTS_SQL, TAG_RE, scored_over
from tidings.session import run_folder
from tidings.sources.relay import decode_region_tag as decode_tags
from tidings.sources.relay import encode_line, write_lines
from tidings.sources.tables import TableSet


def encoded_posts(tables: TableSet) -> DataFrame:
    posts = tables.post_log.filter(F.col("text").isNotNull())
    region = region_column(F.col("user_location"), tables.regions)
    return posts.select("post_id", encode_line(F.col("text"), region).alias("line"))


def encode_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned post lines, tagged ``[CODE]`` when the location resolves, written to a text folder."""
    lines = encoded_posts(TableSet(spark, tables_dir))
    write_lines(lines, run_folder(spark, "encode_lines"))
    return lines


def decode_region_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region code and text of every relay line; null region without a trailing tag."""
    lines = TableSet(spark, tables_dir).relay_lines
    return decode_tags(lines).select("line_id", "text", "region")


def scored_lines(lines: DataFrame, topics: Topics, lexicon: Lexicon, region_codes: list[str] | None) -> DataFrame:
    """Tagged lines with a topic, scored on their text only (never the tag).

    With ``region_codes`` only lines tagged with one of those codes count.
    """
    decoded = decode_tags(lines).filter(F.col("region").isNotNull())
    if region_codes is not None:
        decoded = decoded.filter(F.col("region").isin(region_codes))
    tokens = decoded.select("region", split_tokens(F.col("text")).alias("tokens"))
    classified = tokens.select("region", "tokens", F.explode(topics.topic_matches(F.col("tokens"))).alias("topic"))
    scored = with_compound(classified, "tokens", lexicon)
    return scored.select("region", "topic", polarity(F.col("compound")).alias("polarity"))


def line_totals(lines: DataFrame, tables: TableSet, known_regions_only: bool = True) -> DataFrame:
    codes = tables.regions.codes if known_regions_only else None
    return polarity_totals(scored_lines(lines, tables.topics, tables.lexicon, codes), ["region", "topic"])


def fill_region_grid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region x topic cell of relay-line means, 0.0 for gaps; unknown codes appear nowhere."""
    tables = TableSet(spark, tables_dir)
    totals = line_totals(tables.relay_lines, tables, known_regions_only=False)
    return fill_region_grid(totals, tables.regions, tables.topics).select("region", "topic", "sentiment")


# Relational statements of the relay jobs, in DuckDB SQL.
DECODE_REGION_TAG_SQL = ("SELECT line_id, "
                         "CASE WHEN regexp_matches(value, '" + TAG_RE + "') THEN regexp_extract(value, '" + TAG_RE
                         + "', 1) ELSE value END AS text, "
                         "CASE WHEN regexp_matches(value, '" + TAG_RE + "') THEN regexp_extract(value, '" + TAG_RE
                         + "', 2) END AS region FROM relay_lines")

ENCODE_LINES_SQL = SCORED_POSTS_SQL + """
SELECT b.post_id, CASE WHEN r.region IS NULL THEN b.clean ELSE b.clean || ' [' || r.region || ']' END AS line
FROM base b LEFT JOIN post_region r ON b.rid = r.rid WHERE b.text IS NOT NULL
"""

_RELAY_SCORED = scored_over(RELAY_SOURCE) + """
, line_cells AS (
    SELECT p.tag AS region, t.topic, p.polarity
    FROM polarized p JOIN post_topic t ON p.rid = t.rid WHERE p.tag IS NOT NULL
)
"""

REGIONAL_LINE_SENTIMENT_SQL = _RELAY_SCORED + """
SELECT region, topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts,
       sum(polarity)::DOUBLE / count(*) AS sentiment
FROM line_cells WHERE region IN (SELECT region FROM region_names) GROUP BY region, topic
"""

FILL_REGION_GRID_SQL = _RELAY_SCORED + GRID_TEMPLATE.format(cells="SELECT region, topic, polarity FROM line_cells") + """
SELECT region, topic, sentiment FROM grid
"""
