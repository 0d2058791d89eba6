"""The streaming jobs of both variants, their feed-driven forms and feed ingestion.

Each ``start_*`` function takes a streaming DataFrame plus dictionaries and
folders, starts the query (or queries) and returns them.  Per-post rules are
the batch ones, so a stream split into any micro-batches ends at the batch
result.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.text import hashtags, whitespace_tokens
from tidings.operators.aggregates import fill_region_grid, fill_topics, with_mean
from tidings.operators.dictionaries import Lexicon, Regions, Topics
from tidings.operators.posts import language_filter, scored_posts
from tidings.operators.sentiment import Scorer, polarity, with_compound
from tidings.plans.national import national_payload_frame
from tidings.plans.regional import grid_report, regional_payload_frame
from tidings.plans.relay import scored_lines
from tidings.sources import feed as feed_ops
from tidings.sources.relay import encode_line, tag_text
from tidings.sources.tables import SNAPSHOTS_SCHEMA
from tidings.streaming.jobs import DEFAULT_TRIGGER, Delivery, publish_batch, start_totals_stream

log = logging.getLogger(__name__)


def national_report(topics: Topics) -> Callable[[DataFrame], DataFrame]:
    return lambda totals: fill_topics(totals, topics).select("topic", "polarity_sum", "n_posts", "sentiment")


def national_form_body(topics: Topics) -> Callable[[DataFrame], str]:
    """``field=value&...`` of a national snapshot, values spelled as shortest decimals."""
    fields = [(t.topic, t.field) for t in topics.topics]

    def body(snapshot: DataFrame) -> str:
        row = national_payload_frame(snapshot, fields).first()
        return "&".join(f"{field}={row[field]}" for _, field in fields)

    return body


def regional_report(topics: Topics, regions: Regions) -> Callable[[DataFrame], DataFrame]:
    return lambda totals: grid_report(totals, regions, topics)


def regional_json(topics: Topics, regions: Regions) -> Callable[[DataFrame], str]:
    """JSON object text ``{region: {topic: value}}`` of a regional snapshot."""

    def body(snapshot: DataFrame) -> str:
        grid = fill_region_grid(snapshot.select("region", "topic", "polarity_sum", "n_posts"), regions, topics)
        return regional_payload_frame(grid).select(F.to_json("payload").alias("j")).first()["j"]

    return body


def outbox_delivery(spark: SparkSession, folder: str, variant: str) -> Delivery:
    """Delivery that appends each payload to a snapshots-style table the dashboard reads."""

    def deliver(batch_id: int, payload: str) -> None:
        row = [(batch_id, dt.datetime.now(dt.timezone.utc), variant, payload)]
        spark.createDataFrame(row, SNAPSHOTS_SCHEMA).write.mode("append").parquet(folder)

    return deliver


def http_delivery(url: str, timeout: float = 5.0) -> Delivery:
    """Delivery that POSTs the payload to ``url`` (form body for national, JSON for regional)."""
    import urllib.request

    def deliver(batch_id: int, payload: str) -> None:
        kind = "application/json" if payload.startswith("{") else "application/x-www-form-urlencoded"
        request = urllib.request.Request(url, data=payload.encode("utf-8"), headers={"Content-Type": kind})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            response.read()

    return deliver


def start_national_sentiment(posts: DataFrame, topics: Topics, lexicon: Lexicon, *, checkpoint: str,
                             snapshot_path: str, deliver: Delivery | None = None, trigger: dict | None = None,
                             corrected: bool = False, scorer: Scorer | None = None) -> StreamingQuery:
    """All-time per-topic totals over a post stream; one filled snapshot per non-empty batch.

    ``scorer`` replaces the lexicon rules, as in :func:`scored_posts`.
    """
    scored = scored_posts(posts, topics, lexicon, keep=(), corrected=corrected, scorer=scorer)
    return start_totals_stream(scored, ["topic"], checkpoint=checkpoint, snapshot_path=snapshot_path,
                               report=national_report(topics), payload=national_form_body(topics),
                               deliver=deliver, trigger=trigger)


def start_regional_sentiment(posts: DataFrame, topics: Topics, lexicon: Lexicon, regions: Regions, *,
                             checkpoint: str, snapshot_path: str, deliver: Delivery | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """All-time region x topic totals over a post stream; one full grid per non-empty batch."""
    scored = scored_posts(posts, topics, lexicon, regions=regions, keep=(), require_region=True)
    return start_totals_stream(scored, ["region", "topic"], checkpoint=checkpoint, snapshot_path=snapshot_path,
                               report=regional_report(topics, regions), payload=regional_json(topics, regions),
                               deliver=deliver, trigger=trigger)


def start_topic_totals(posts: DataFrame, topics: Topics, lexicon: Lexicon, *, checkpoint: str,
                       snapshot_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Complete per-topic totals each batch, never evicted."""
    scored = scored_posts(posts, topics, lexicon, keep=())
    return start_totals_stream(scored, ["topic"], checkpoint=checkpoint, snapshot_path=snapshot_path,
                               report=lambda totals: totals, trigger=trigger)


def start_region_totals(posts: DataFrame, topics: Topics, lexicon: Lexicon, regions: Regions, *,
                        checkpoint: str, snapshot_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Complete region x topic totals each batch, never evicted."""
    scored = scored_posts(posts, topics, lexicon, regions=regions, keep=(), require_region=True)
    return start_totals_stream(scored, ["region", "topic"], checkpoint=checkpoint, snapshot_path=snapshot_path,
                               report=lambda totals: totals, trigger=trigger)


def start_line_sentiment(lines: DataFrame, topics: Topics, lexicon: Lexicon, regions: Regions, *,
                         checkpoint: str, snapshot_path: str, trigger: dict | None = None) -> StreamingQuery:
    """The regional stream job over tagged relay lines: totals per tagged region and topic."""
    scored = scored_lines(lines, topics, lexicon, regions.codes)
    return start_totals_stream(scored, ["region", "topic"], checkpoint=checkpoint, snapshot_path=snapshot_path,
                               report=lambda totals: with_mean(totals), trigger=trigger)


def log_topics(rows: list[Row]) -> None:
    log.info("topics: %s", ", ".join(f"{r['topic']} {r['sentiment']}" for r in rows))


def start_national_lines(lines: DataFrame, topics: Topics, lexicon: Lexicon, *, checkpoint: str, snapshot_path: str,
                         view: str = "topics", show: Callable[[list[Row]], None] = log_topics,
                         deliver: Delivery | None = None, trigger: dict | None = None) -> StreamingQuery:
    """The national stream job over relayed text lines (``value``), tagged or not.

    After each non-empty batch the temporary view ``view`` (topic, sentiment)
    is replaced in the session that starts the job, shown in topic order, and
    the national payload is delivered.  The view reads the written snapshot,
    so it stays valid after the batch.
    """
    spark = lines.sparkSession
    tokens = lines.select(whitespace_tokens(tag_text(F.col("value"))).alias("tokens"))
    classified = tokens.select("tokens", F.explode(topics.topic_matches(F.col("tokens"))).alias("topic"))
    scored = with_compound(classified, "tokens", lexicon).select("topic", polarity(F.col("compound")).alias("polarity"))
    body = national_form_body(topics)

    def replace_view(snapshot: str) -> None:
        spark.read.parquet(snapshot).select("topic", "sentiment").createOrReplaceTempView(view)
        show(spark.table(view).orderBy("topic").collect())

    return start_totals_stream(scored, ["topic"], checkpoint=checkpoint, snapshot_path=snapshot_path, report=with_mean,
                               payload=lambda snapshot: body(fill_topics(snapshot, topics)), deliver=deliver,
                               trigger=trigger, written=replace_view)


def top_hashtags(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hashtags with most posts, numbered; ties go to the smaller hashtag."""
    order = [F.desc("n_posts"), F.asc("hashtag")]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "hashtag", "n_posts")


def hashtag_json(top: DataFrame) -> str:
    """JSON object text ``{hashtag: posts}`` in rank order."""
    return json.dumps({r["hashtag"]: r["n_posts"] for r in top.orderBy("rank").collect()})


def start_top_hashtags(posts: DataFrame, *, checkpoint: str, snapshot_path: str, deliver: Delivery | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Posts per hashtag since the start; the ten most used are published after each non-empty batch.

    The state grows with the number of different hashtags, so it keeps the
    session's number of shuffle partitions.
    """
    english = language_filter(posts).where("text is not null")
    counts = english.select(F.explode(hashtags("text")).alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n_posts"))
    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish_batch(top_hashtags, snapshot_path, hashtag_json, deliver))
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start_quarantine(feed: DataFrame, quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected feed records (``seq``, raw ``value``) to a quarantine table, exactly once."""
    decoded = feed_ops.decode_feed(feed)
    rejected = decoded.filter(~F.col("accepted")).select("seq", "value", "received_at")
    return (rejected.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start(quarantine_path))


def start_feed_ingest(feed: DataFrame, posts_path: str, quarantine_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep one post per accepted ``seq`` in a post table and one row per rejected ``seq`` in a quarantine table.

    Each batch inserts only the numbers that are not stored yet.  Records may
    therefore arrive in any order and however late, and a redelivery or a
    replayed batch adds nothing.
    """
    def insert(batch: DataFrame, _: int) -> None:
        feed_ops.ingest_feed(batch, posts_path, quarantine_path)

    return (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(insert)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def feed_lines(feed: DataFrame, regions: Regions | None) -> DataFrame:
    """Relay lines built from accepted English feed records (tagged when ``regions`` is given)."""
    from tidings.operators.posts import region_column

    posts = feed_ops.decode_feed(feed).filter(F.col("accepted") & (F.col("lang") == "en"))
    if regions is None:
        return posts.select(encode_line(F.col("text"), F.lit(None)).alias("value"))
    posts = posts.filter(F.col("user_location").isNotNull())
    region = region_column(F.col("user_location"), regions)
    return posts.select(region.alias("region"), "text").filter(F.col("region").isNotNull()).select(
        encode_line(F.col("text"), F.col("region")).alias("value"))


def start_feed_national(feed: DataFrame, topics: Topics, lexicon: Lexicon, *, checkpoint_root: str,
                        snapshot_path: str, quarantine_path: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Raw feed to national totals, as client relay and stream job together produce them."""
    from tidings.functions.text import split_tokens

    lines = feed_lines(feed, None)
    tokens = lines.select(split_tokens(F.col("value")).alias("tokens"))
    classified = tokens.select("tokens", F.explode(topics.topic_matches(F.col("tokens"))).alias("topic"))
    scored = with_compound(classified, "tokens", lexicon).select("topic", polarity(F.col("compound")).alias("polarity"))
    totals_query = start_totals_stream(scored, ["topic"], checkpoint=f"{checkpoint_root}/totals",
                                       snapshot_path=snapshot_path, report=national_report(topics), trigger=trigger)
    return [totals_query, start_quarantine(feed, quarantine_path, f"{checkpoint_root}/quarantine", trigger)]


def start_feed_regional(feed: DataFrame, topics: Topics, lexicon: Lexicon, regions: Regions, *,
                        checkpoint_root: str, snapshot_path: str, quarantine_path: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Raw feed to the region x topic grid with leaders, through tagged relay lines."""
    lines = feed_lines(feed, regions)
    scored = scored_lines(lines, topics, lexicon, None)
    totals_query = start_totals_stream(scored, ["region", "topic"], checkpoint=f"{checkpoint_root}/totals",
                                       snapshot_path=snapshot_path, report=regional_report(topics, regions),
                                       trigger=trigger)
    return [totals_query, start_quarantine(feed, quarantine_path, f"{checkpoint_root}/quarantine", trigger)]


def start_line_copy(lines: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy relay lines unchanged to a Parquet table, exactly once per input row."""
    return (lines.select("line_id", "value").writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start(sink_path))
