"""Regional variant: region by topic grid of mean polarity, leaders and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.numbers import shortest_decimal
from tidings.operators.aggregates import (composite_label, fill_region_grid, leader_choice, leader_columns, mean_of,
                                          ordered_by_label, pivot_by_topic, polarity_totals, region_leaders)
from tidings.operators.dictionaries import Regions, Topics
from tidings.operators.posts import scored_posts
from tidings.plans.national import national_totals
from tidings.plans.sql_common import GRID_TEMPLATE, SCORED_POSTS_SQL
from tidings.sources.tables import TableSet


def regional_totals(tables: TableSet, corrected: bool = False) -> DataFrame:
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, regions=tables.regions,
                          corrected=corrected, gated=not corrected, keep=(), require_region=True)
    return polarity_totals(scored, ["region", "topic"])


def grid_report(totals: DataFrame, regions: Regions, topics: Topics) -> DataFrame:
    """Full grid with totals, mean and each region's leader repeated on its rows.

    The leader is a window over the grid's own rows (regions x topics), so the
    totals are computed once rather than once for the cells and once for the leaders.
    """
    grid = fill_region_grid(totals, regions, topics)
    best = F.max(leader_choice(F.col("sentiment"), F.col("tie_rank"), F.col("topic"), F.col("leader_code"))).over(
        Window.partitionBy("region"))
    leader = leader_columns(best, topics.no_leader_code)[0]
    return grid.select("region", "topic", "polarity_sum", "n_posts", "sentiment", leader)


def region_topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity sum and count per region and topic with at least one located, classified English post."""
    return regional_totals(TableSet(spark, tables_dir))


def regional_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region x topic cell with totals, mean (0.0 when empty) and the region's leader."""
    tables = TableSet(spark, tables_dir)
    return grid_report(regional_totals(tables), tables.regions, tables.topics)


def corrected_regional_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`regional_sentiment`, with phrase matching and no location gate."""
    tables = TableSet(spark, tables_dir)
    return grid_report(regional_totals(tables, corrected=True), tables.regions, tables.topics)


def pivot_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per region with one mean column per topic."""
    tables = TableSet(spark, tables_dir)
    grid = fill_region_grid(regional_totals(tables), tables.regions, tables.topics)
    return pivot_by_topic(grid, tables.topics).select("region", *tables.topics.names)


def region_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's topic with the highest positive mean, ties by tie rank; code 3 without one."""
    tables = TableSet(spark, tables_dir)
    grid = fill_region_grid(regional_totals(tables), tables.regions, tables.topics)
    return region_leaders(grid, tables.topics).select("region", "leader", "leader_code")


def region_map_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and leader code of every region, for the map view."""
    tables = TableSet(spark, tables_dir)
    grid = fill_region_grid(regional_totals(tables), tables.regions, tables.topics)
    leaders = region_leaders(grid, tables.topics)
    names = tables.regions.region_frame().select("region", "name")
    return names.join(leaders, "region", "left").select(
        "region", "name", "leader",
        F.coalesce(F.col("leader_code"), F.lit(tables.topics.no_leader_code)).alias("leader_code"))


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label ``CODE_Topic`` of every region and topic total."""
    totals = region_topic_totals(spark, tables_dir)
    return totals.select("region", "topic", composite_label(F.col("region"), F.col("topic")).alias("label"))


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and topic means listed in ascending label order, numbered from 1."""
    return ordered_by_label(region_topic_totals(spark, tables_dir)).select("label", "sentiment", "position")


def lookup_sentiment(spark: SparkSession, tables_dir: str, topic: str = "Granite",
                     region: str | None = None) -> DataFrame:
    """Mean for one topic, or one region and topic; no row when the key has no posts."""
    tables = TableSet(spark, tables_dir)
    if region is None:
        totals = national_totals(tables).filter(F.col("topic") == F.lit(topic))
        region_col = F.lit(None).cast("string")
    else:
        totals = regional_totals(tables).filter((F.col("topic") == F.lit(topic)) & (F.col("region") == F.lit(region)))
        region_col = F.lit(region)
    return totals.select(region_col.alias("region"), "topic",
                         mean_of(F.col("polarity_sum"), F.col("n_posts")).alias("sentiment"))


def regional_payload_frame(grid: DataFrame) -> DataFrame:
    """One row holding ``region -> topic -> mean text`` over the full grid."""
    cells = grid.select("region", "region_priority", "topic",
                        shortest_decimal(F.col("sentiment")).alias("value"))
    per_region = cells.groupBy("region", "region_priority").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "value"))).alias("topics"))
    return per_region.agg(
        F.map_from_entries(F.transform(
            F.array_sort(F.collect_list(F.struct("region_priority", "region", "topics")),
                         lambda l, r: l.getField("region_priority") - r.getField("region_priority")),
            lambda e: F.struct(e.getField("region"), e.getField("topics")))).alias("payload"))


def regional_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested regional payload of the whole post log; ``to_json`` of it is what is delivered."""
    tables = TableSet(spark, tables_dir)
    grid = fill_region_grid(regional_totals(tables), tables.regions, tables.topics)
    return regional_payload_frame(grid)


# Relational statements of the regional queries, in DuckDB SQL.
REGION_TOPIC_TOTALS_SQL = SCORED_POSTS_SQL + """
SELECT region, topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts
FROM enriched WHERE region IS NOT NULL GROUP BY region, topic
"""

_REGIONAL_GRID = SCORED_POSTS_SQL + GRID_TEMPLATE.format(
    cells="SELECT region, topic, polarity FROM enriched WHERE region IS NOT NULL")

_CORRECTED_GRID = SCORED_POSTS_SQL + GRID_TEMPLATE.format(
    cells="SELECT region, topic, polarity FROM enriched_corrected WHERE region IS NOT NULL")

REGIONAL_SENTIMENT_SQL = _REGIONAL_GRID + """
SELECT g.region, g.topic, g.polarity_sum, g.n_posts, g.sentiment, l.leader
FROM grid g JOIN leaders l ON g.region = l.region
"""

CORRECTED_REGIONAL_SENTIMENT_SQL = _CORRECTED_GRID + """
SELECT g.region, g.topic, g.polarity_sum, g.n_posts, g.sentiment, l.leader
FROM grid g JOIN leaders l ON g.region = l.region
"""

PIVOT_TOPICS_SQL = _REGIONAL_GRID + """
SELECT region,
       max(CASE WHEN topic = 'Tidewater' THEN sentiment END) AS Tidewater,
       max(CASE WHEN topic = 'Granite' THEN sentiment END) AS Granite,
       max(CASE WHEN topic = 'Meadow' THEN sentiment END) AS Meadow
FROM grid GROUP BY region
"""

REGION_LEADER_SQL = _REGIONAL_GRID + "SELECT region, leader, leader_code FROM leaders"

REGION_MAP_TABLE_SQL = _REGIONAL_GRID + """
SELECT rn.region, rn.name, l.leader, l.leader_code FROM region_names rn JOIN leaders l ON rn.region = l.region
"""

COMPOSITE_KEY_SQL = SCORED_POSTS_SQL + """
SELECT DISTINCT region, topic, region || '_' || topic AS label FROM enriched WHERE region IS NOT NULL
"""

ORDERED_REPORT_SQL = SCORED_POSTS_SQL + """
, totals AS (SELECT region || '_' || topic AS label, sum(polarity)::DOUBLE / count(*) AS sentiment
             FROM enriched WHERE region IS NOT NULL GROUP BY region, topic)
SELECT label, sentiment, (row_number() OVER (ORDER BY label))::INTEGER AS position FROM totals
"""

LOOKUP_SENTIMENT_SQL = SCORED_POSTS_SQL + """
SELECT CAST(NULL AS VARCHAR) AS region, topic, sum(polarity)::DOUBLE / count(*) AS sentiment
FROM enriched WHERE topic = 'Granite' GROUP BY topic
"""
