"""National variant: mean polarity of English posts per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.numbers import shortest_decimal
from tidings.operators.aggregates import fill_topics, polarity_totals, with_mean
from tidings.operators.posts import scored_posts
from tidings.plans.sql_common import NATIONAL_TEMPLATE, SCORED_POSTS_SQL
from tidings.sources.tables import TableSet


def national_totals(tables: TableSet, corrected: bool = False) -> DataFrame:
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, corrected=corrected, keep=())
    return polarity_totals(scored, ["topic"])


def topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity sum and post count per topic over classified English posts (no filling)."""
    return national_totals(TableSet(spark, tables_dir))


def mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean polarity per topic seen: integer sum over integer count."""
    return with_mean(topic_totals(spark, tables_dir)).select("topic", "sentiment")


def fill_topics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed topic's mean polarity, 0.0 for a topic without posts."""
    tables = TableSet(spark, tables_dir)
    return fill_topics(national_totals(tables), tables.topics).select("topic", "sentiment")


def national_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed topic: polarity_sum, n_posts and mean sentiment over the post log."""
    tables = TableSet(spark, tables_dir)
    return fill_topics(national_totals(tables), tables.topics).select("topic", "polarity_sum", "n_posts", "sentiment")


def corrected_national_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`national_sentiment`, with multi-word terms matched as adjacent tokens."""
    tables = TableSet(spark, tables_dir)
    totals = national_totals(tables, corrected=True)
    return fill_topics(totals, tables.topics).select("topic", "polarity_sum", "n_posts", "sentiment")


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register current per-topic means as the temporary view ``topics`` and read it back by topic."""
    mean_sentiment(spark, tables_dir).createOrReplaceTempView("topics")
    return spark.sql("SELECT topic, sentiment FROM topics ORDER BY topic ASC")


def national_payload_frame(filled: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """One row with one text column per topic field, spelled as the shortest round-tripping decimal."""
    spelled = filled.select("topic", shortest_decimal(F.col("sentiment")).alias("value"))
    return spelled.agg(*[F.max(F.when(F.col("topic") == topic, F.col("value"))).alias(field) for topic, field in fields])


def national_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row national payload of the whole post log."""
    tables = TableSet(spark, tables_dir)
    filled = fill_topics(national_totals(tables), tables.topics)
    return national_payload_frame(filled, [(t.topic, t.field) for t in tables.topics.topics])


# Relational statements of the national queries, in DuckDB SQL.
TOPIC_TOTALS_SQL = SCORED_POSTS_SQL + """
SELECT topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts FROM enriched GROUP BY topic
"""

MEAN_SENTIMENT_SQL = SCORED_POSTS_SQL + """
SELECT topic, sum(polarity)::DOUBLE / count(*) AS sentiment FROM enriched GROUP BY topic
"""

FILL_TOPICS_SQL = SCORED_POSTS_SQL + """
, totals AS (SELECT topic, sum(polarity)::DOUBLE / count(*) AS sentiment FROM enriched GROUP BY topic)
SELECT tl.topic, coalesce(t.sentiment, 0.0) AS sentiment FROM topic_list tl LEFT JOIN totals t ON t.topic = tl.topic
"""

NATIONAL_SENTIMENT_SQL = SCORED_POSTS_SQL + NATIONAL_TEMPLATE.format(rows="enriched")

CORRECTED_NATIONAL_SENTIMENT_SQL = SCORED_POSTS_SQL + NATIONAL_TEMPLATE.format(rows="enriched_corrected")

SQL_VIEW_SQL = MEAN_SENTIMENT_SQL + " ORDER BY topic"

NATIONAL_PAYLOAD_SQL = SCORED_POSTS_SQL + """
, totals AS (SELECT topic, sum(polarity)::DOUBLE / count(*) AS sentiment FROM enriched GROUP BY topic),
filled AS (SELECT tl.field, coalesce(t.sentiment, 0.0) AS sentiment FROM topic_list tl LEFT JOIN totals t ON t.topic = tl.topic)
SELECT max(CASE WHEN field = 'tidewater' THEN sentiment::VARCHAR END) AS tidewater,
       max(CASE WHEN field = 'granite' THEN sentiment::VARCHAR END) AS granite,
       max(CASE WHEN field = 'meadow' THEN sentiment::VARCHAR END) AS meadow
FROM filled
"""
