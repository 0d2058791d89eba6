"""Feed quality reports: how far the means rest on late arrivals, reposts and regional volume.

Timelines place posts at their event time, so posts that arrive long after
they were written change history that a dashboard has already shown.
Reposts repeat one text under many ids, and every copy counts in the means.
These reports size both effects from the post log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import tokenize
from tidings.operators.posts import region_column, scored_posts
from tidings.plans.sql_common import SCORED_POSTS_SQL
from tidings.sources.tables import TableSet

LATE_AFTER_SECONDS = 3600


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_arrivals(spark: SparkSession, tables_dir: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of arrival: posts received, posts received more than an hour after they were written.

    Every post_log row counts, repeats included.  ``max_delay_hours`` is the
    longest gap between writing and arrival that day.
    """
    posts = TableSet(spark, tables_dir).post_log
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")).cast("double") / 1e6
    daily = posts.select(utc_day(F.col("received_at")).alias("day"), delay.alias("delay")).groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.sum(F.when(F.col("delay") > late_after_seconds, 1).otherwise(0)).cast("bigint").alias("n_late"),
        (F.max("delay") / 3600.0).alias("max_delay_hours"),
    )
    return daily.select("day", "n_posts", "n_late", (F.col("n_late") / F.col("n_posts")).alias("late_share"),
                        "max_delay_hours")


def repost_key(text: Column) -> Column:
    """Tokens of a post without a leading ``RT @handle:`` repost prefix."""
    return tokenize(F.regexp_replace(text, r"^\s*(?i:rt)\s+@\w+:\s*", ""))


def repost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: counted posts, distinct texts among them, and the share that repeats an earlier text.

    Posts are those of national sentiment.  Texts are compared on their tokens
    after dropping a leading ``RT @handle:`` prefix.  The per-text counts are a
    partial aggregation, so a text repeated by a third of all posts still
    shuffles only one partial count per task.
    """
    tables = TableSet(spark, tables_dir)
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("text",))
    keyed = scored.select("topic", repost_key(F.col("text")).alias("key"))
    per_text = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("copies"))
    per_topic = per_text.groupBy("topic").agg(F.sum("copies").cast("bigint").alias("n_posts"),
                                              F.count(F.lit(1)).cast("bigint").alias("n_texts"))
    return per_topic.select("topic", "n_posts", "n_texts",
                            (F.lit(1.0) - F.col("n_texts") / F.col("n_posts")).alias("repost_share"))


def region_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: English posts located there, those of them with a topic, and their share of the map.

    ``share_of_map`` is the region's classified posts over all located,
    classified posts, so it shows how much each region's colour on the map
    rests on.  Every region of the dictionary appears, with zeros when empty.
    """
    tables = TableSet(spark, tables_dir)
    posts = tables.post_log.filter((F.col("lang") == "en") & F.col("text").isNotNull())
    located = posts.select(region_column(F.col("user_location"), tables.regions).alias("region"),
                           tables.topics.topic_of(tokenize(F.col("text"))).alias("topic"))
    counts = located.filter(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_located"), F.count("topic").cast("bigint").alias("n_classified"))
    grid = tables.regions.region_frame().join(counts, "region", "left").select(
        "region", "name", F.coalesce("n_located", F.lit(0).cast("bigint")).alias("n_located"),
        F.coalesce("n_classified", F.lit(0).cast("bigint")).alias("n_classified"))
    total = F.sum("n_classified").over(Window.partitionBy())
    return grid.select("region", "name", "n_located", "n_classified",
                       F.coalesce(F.try_divide(F.col("n_classified").cast("double"), total.cast("double")),
                                  F.lit(0.0)).alias("share_of_map"))


# Relational statements of the quality reports, in DuckDB SQL.
LATE_ARRIVALS_SQL = """
WITH d AS (
    SELECT CAST(to_timestamp((epoch_us(received_at) // 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
           (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
    FROM post_log
)
SELECT day, count(*)::BIGINT AS n_posts, sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END)::BIGINT AS n_late,
       sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS late_share,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY day
"""

REPOST_SHARE_SQL = SCORED_POSTS_SQL + """
, keyed AS (
    SELECT e.topic, CASE WHEN len(t.toks) >= 2 AND t.toks[1] = 'rt' THEN t.toks[3:] ELSE t.toks END AS key
    FROM enriched e JOIN token_lists t ON e.rid = t.rid
),
per_text AS (SELECT topic, key, count(*) AS copies FROM keyed GROUP BY topic, key)
SELECT topic, sum(copies)::BIGINT AS n_posts, count(*)::BIGINT AS n_texts,
       1.0 - count(*)::DOUBLE / sum(copies) AS repost_share
FROM per_text GROUP BY topic
"""

REGION_VOLUME_SQL = SCORED_POSTS_SQL + """
, counts AS (
    SELECT r.region, count(*)::BIGINT AS n_located, count(t.topic)::BIGINT AS n_classified
    FROM base b JOIN post_region r ON b.rid = r.rid LEFT JOIN post_topic t ON b.rid = t.rid
    WHERE b.lang = 'en' AND b.text IS NOT NULL
    GROUP BY r.region
),
grid AS (
    SELECT rn.region, rn.name, coalesce(c.n_located, 0)::BIGINT AS n_located,
           coalesce(c.n_classified, 0)::BIGINT AS n_classified
    FROM region_names rn LEFT JOIN counts c ON c.region = rn.region
)
SELECT region, name, n_located, n_classified,
       coalesce(n_classified::DOUBLE / nullif(sum(n_classified) OVER (), 0), 0.0) AS share_of_map
FROM grid
"""
