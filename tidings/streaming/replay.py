"""Streams over posts that are already stored: totals that begin at a backfill, and snapshots replayed by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.text import tokenize
from tidings.operators.aggregates import fill_topics, polarity_totals
from tidings.operators.dictionaries import Lexicon, Topics
from tidings.operators.posts import DEFAULT_LANGUAGES, scored_posts
from tidings.operators.sentiment import Scorer, polarity, with_compound
from tidings.sources.feed import path_exists
from tidings.streaming.arrivals import DAY_SECONDS
from tidings.streaming.jobs import DEFAULT_TRIGGER, STATE_PARTITIONS, Delivery, publish_batch, start_with_partitions
from tidings.streaming.sentiment import national_form_body
from tidings.streaming.sources import file_stream

HISTORY_SCHEMA = "topic string, polarity_sum bigint, n_posts bigint"


def store_history(history: DataFrame, topics: Topics, lexicon: Lexicon, path: str, scorer: Scorer | None = None) -> None:
    """Total the posts of ``history`` once; a later call for the same ``path`` leaves the stored totals as they are."""
    spark = history.sparkSession
    if path_exists(spark, path) and not spark.read.schema(HISTORY_SCHEMA).parquet(path).isEmpty():
        return
    totals = polarity_totals(scored_posts(history, topics, lexicon, keep=(), scorer=scorer), ["topic"])
    # One file, which appears as a whole or not at all.
    totals.coalesce(1).write.mode("append").parquet(path)


def backfilled_report(totals: DataFrame, topics: Topics) -> DataFrame:
    """Every listed topic with its posts in the history and its totals and mean over history and stream."""
    history = totals.select("topic", "history_posts")
    return fill_topics(totals, topics).join(history, "topic", "left").select(
        "topic", F.coalesce("history_posts", F.expr("0L")).alias("history_posts"), "polarity_sum", "n_posts", "sentiment")


def start_backfilled_sentiment(posts: DataFrame, topics: Topics, lexicon: Lexicon, *, history_path: str, checkpoint: str,
                               snapshot_path: str, deliver: Delivery | None = None, trigger: dict | None = None,
                               scorer: Scorer | None = None) -> StreamingQuery:
    """Totals per topic over a post stream that begin at those stored by :func:`store_history`.

    The stored totals are a second input of the query and arrive with its first
    batch.  The checkpoint remembers that they were read, as it does for posts,
    so no restart adds them again.
    """
    before = file_stream(posts.sparkSession, history_path, HISTORY_SCHEMA).withColumn("history_posts", F.col("n_posts"))
    live = scored_posts(posts, topics, lexicon, keep=(), scorer=scorer).select(
        "topic", F.col("polarity").cast("bigint").alias("polarity_sum"), F.expr("1L").alias("n_posts"), F.expr("0L").alias("history_posts"))
    totals = before.unionByName(live).groupBy("topic").agg(
        *[F.coalesce(F.sum(c), F.expr("0L")).alias(c) for c in ("polarity_sum", "n_posts", "history_posts")])
    publish = publish_batch(lambda t: backfilled_report(t, topics), snapshot_path, national_form_body(topics), deliver)
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    return start_with_partitions(writer, posts.sparkSession, STATE_PARTITIONS)


def start_snapshot_replay(posts: DataFrame, topics: Topics, lexicon: Lexicon, *, checkpoint: str, snapshot_path: str,
                          seconds: int = DAY_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """One snapshot of the national totals for each interval of arrivals, with the interval's end as ``batch_end``.

    ``posts`` is an arrival stream with the same ``seconds``.  Posts that do not
    count are kept in the totals under a null topic: they tell that their
    interval is over.  Nothing is published before the first post that counts.
    """
    counted = F.when(F.col("lang").isin(list(DEFAULT_LANGUAGES)), F.col("text"))
    end = F.timestamp_seconds((F.floor(F.unix_seconds("received_at") / seconds) + 1) * seconds)
    tokens = posts.select(tokenize(counted).alias("tokens"), end.alias("batch_end"))
    topic = tokens.select("batch_end", "tokens", F.explode_outer(topics.topic_matches(F.col("tokens"))).alias("topic"))
    classified = topic.select("batch_end", "topic", F.when(F.col("topic").isNotNull(), F.col("tokens")).alias("tokens"))
    scored = with_compound(classified, "tokens", lexicon).withColumn("polarity", polarity(F.col("compound")))
    totals = scored.groupBy("topic").agg(F.sum("polarity").alias("polarity_sum"), F.count(F.lit(1)).alias("n_posts"),
                                         F.max("batch_end").alias("batch_end"))
    publish = publish_batch(lambda t: fill_topics(t.where("topic IS NOT NULL"), topics).select(
        F.lit(t.agg(F.max("batch_end")).first()[0]).alias("batch_end"), "topic", "polarity_sum", "n_posts", "sentiment"), snapshot_path)

    def publish_counted(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.where("topic IS NOT NULL").isEmpty():
                publish(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_counted)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    return start_with_partitions(writer, posts.sparkSession, STATE_PARTITIONS)
