"""Chart timelines over event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import timelines as tl
from tidings.operators.posts import scored_posts
from tidings.plans.sql_common import SCORED_POSTS_SQL
from tidings.sources.tables import TableSet


def sentiment_timeline(spark: SparkSession, tables_dir: str, tick_seconds: int = 5) -> DataFrame:
    """Each topic's cumulative mean polarity at every tick (5 s by default)."""
    tables = TableSet(spark, tables_dir)
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("ts",))
    return tl.topic_timeline(scored, tables.topics, tick_seconds).select("tick", "topic", "sentiment")


def topic_share_timeline(spark: SparkSession, tables_dir: str, tick_seconds: int = 5) -> DataFrame:
    """Each topic's share of all classified posts so far at every tick (5 s by default)."""
    tables = TableSet(spark, tables_dir)
    # Only topic and time are used, so the scoring drops out of the plan.
    posts = scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("ts",)).select("ts", "topic")
    return tl.topic_shares(posts, tables.topics, tick_seconds)


def _regional_scored(tables: TableSet) -> DataFrame:
    return scored_posts(tables.post_log, tables.topics, tables.lexicon, regions=tables.regions,
                        keep=("ts",), require_region=True)


def region_timeline(spark: SparkSession, tables_dir: str, region: str = "AT", tick_seconds: int = 10) -> DataFrame:
    """Cumulative mean polarity per topic at every tick (10 s) for one region."""
    tables = TableSet(spark, tables_dir)
    return tl.region_topic_timeline(_regional_scored(tables), tables.topics, region, tick_seconds).select(
        "tick", "region", "topic", "sentiment")


def leader_timeline(spark: SparkSession, tables_dir: str, tick_seconds: int = 10) -> DataFrame:
    """Each region's leader at every tick (10 s), from cumulative regional means."""
    tables = TableSet(spark, tables_dir)
    return tl.leader_timeline(_regional_scored(tables), tables.topics, tables.regions, tick_seconds).select(
        "tick", "region", "leader", "leader_code")


# Relational statements of the timelines, in DuckDB SQL: a dense tick series
# left-joined to per-tick totals and summed in a running window.
def _timeline_sql(tick_seconds: int, regional: bool) -> str:
    step = tick_seconds * 1_000_000
    rows = "enriched WHERE region IS NOT NULL" if regional else "enriched"
    return SCORED_POSTS_SQL + f"""
, ticked AS (
    SELECT *, epoch_us(ts) - (epoch_us(ts) % {step}) + {step} AS tick_us FROM {rows}
),
bounds AS (SELECT min(tick_us) AS lo, max(tick_us) AS hi FROM ticked),
ticks AS (SELECT unnest(generate_series(lo, hi, {step})) AS tick_us FROM bounds)
"""


SENTIMENT_TIMELINE_SQL = _timeline_sql(5, regional=False) + """
, per_tick AS (SELECT tick_us, topic, sum(polarity) AS s, count(*) AS n FROM ticked GROUP BY ALL),
grid AS (
    SELECT t.tick_us, tl.topic, coalesce(p.s, 0) AS s, coalesce(p.n, 0) AS n
    FROM ticks t CROSS JOIN topic_list tl LEFT JOIN per_tick p ON p.tick_us = t.tick_us AND p.topic = tl.topic
),
running AS (
    SELECT tick_us, topic, sum(s) OVER w AS s, sum(n) OVER w AS n FROM grid
    WINDOW w AS (PARTITION BY topic ORDER BY tick_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT make_timestamp(tick_us) AS tick, topic, CASE WHEN n = 0 THEN 0.0 ELSE s::DOUBLE / n END AS sentiment FROM running
"""

REGION_TIMELINE_SQL = _timeline_sql(10, regional=True) + """
, per_tick AS (SELECT tick_us, topic, sum(polarity) AS s, count(*) AS n FROM ticked WHERE region = 'AT' GROUP BY ALL),
grid AS (
    SELECT t.tick_us, tl.topic, coalesce(p.s, 0) AS s, coalesce(p.n, 0) AS n
    FROM ticks t CROSS JOIN topic_list tl LEFT JOIN per_tick p ON p.tick_us = t.tick_us AND p.topic = tl.topic
),
running AS (
    SELECT tick_us, topic, sum(s) OVER w AS s, sum(n) OVER w AS n FROM grid
    WINDOW w AS (PARTITION BY topic ORDER BY tick_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT make_timestamp(tick_us) AS tick, 'AT' AS region, topic,
       CASE WHEN n = 0 THEN 0.0 ELSE s::DOUBLE / n END AS sentiment FROM running
"""

LEADER_TIMELINE_SQL = _timeline_sql(10, regional=True) + """
, per_tick AS (SELECT tick_us, region, topic, sum(polarity) AS s, count(*) AS n FROM ticked GROUP BY ALL),
grid AS (
    SELECT t.tick_us, rn.region, tl.topic, tl.tie_rank, tl.leader_code, coalesce(p.s, 0) AS s, coalesce(p.n, 0) AS n
    FROM ticks t CROSS JOIN region_names rn CROSS JOIN topic_list tl
    LEFT JOIN per_tick p ON p.tick_us = t.tick_us AND p.region = rn.region AND p.topic = tl.topic
),
running AS (
    SELECT tick_us, region, topic, tie_rank, leader_code, sum(s) OVER w AS s, sum(n) OVER w AS n FROM grid
    WINDOW w AS (PARTITION BY region, topic ORDER BY tick_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
means AS (SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE s::DOUBLE / n END AS sentiment FROM running),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tick_us, region ORDER BY sentiment DESC, tie_rank) AS rk FROM means)
SELECT make_timestamp(tick_us) AS tick, region, CASE WHEN sentiment > 0 THEN topic END AS leader,
       CASE WHEN sentiment > 0 THEN leader_code ELSE 3 END AS leader_code
FROM ranked WHERE rk = 1
"""

TOPIC_SHARE_TIMELINE_SQL = _timeline_sql(5, regional=False) + """
, per_tick AS (SELECT tick_us, topic, count(*) AS n FROM ticked GROUP BY ALL),
running AS (
    SELECT t.tick_us, tl.topic, sum(coalesce(p.n, 0)) OVER (PARTITION BY tl.topic ORDER BY t.tick_us) AS n
    FROM ticks t CROSS JOIN topic_list tl LEFT JOIN per_tick p ON p.tick_us = t.tick_us AND p.topic = tl.topic
)
SELECT make_timestamp(tick_us) AS tick, topic, n::BIGINT AS n_posts, n::DOUBLE / sum(n) OVER (PARTITION BY tick_us) AS share
FROM running
"""
