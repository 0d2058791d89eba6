"""Stored posts sent through the stream jobs again: totals begun at a backfill, lost snapshots, and a check of stored state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.plans.sql_common import SCORED_POSTS_SQL, scored_over
from tidings.session import run_folder
from tidings.sources.feed import path_exists
from tidings.sources.tables import POST_LOG_SCHEMA, TableSet
from tidings.streaming import replay
from tidings.streaming import sentiment as jobs
from tidings.streaming.arrivals import DAY_SECONDS, arrival_stream, write_arrival_log
from tidings.streaming.jobs import (AT_ONCE, UNTIL_CAUGHT_UP, latest_snapshot_rows, read_snapshots, run_all_batches,
                                   run_until_caught_up)
from tidings.streaming.sources import table_stream
from tidings.streaming.state import state_report

#: Posts received before this moment are the history, the others the stream.
BACKFILL_UNTIL = dt.datetime(2026, 9, 21, tzinfo=dt.timezone.utc)


def backfilled_sentiment_stream(spark: SparkSession, tables_dir: str, start: dt.datetime = BACKFILL_UNTIL,
                                seconds: int = 7 * DAY_SECONDS) -> DataFrame:
    """National totals of a stream that begins at the totals of the posts received before ``start``."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "backfilled_sentiment_stream")
    live = F.col("received_at") >= F.lit(start)
    replay.store_history(tables.post_log.where(~live), tables.topics, tables.lexicon, f"{folder}/history")
    write_arrival_log(tables.post_log.where(live), f"{folder}/log")
    run_all_batches(replay.start_backfilled_sentiment(
        arrival_stream(spark, f"{folder}/log", POST_LOG_SCHEMA, seconds), tables.topics, tables.lexicon,
        history_path=f"{folder}/history", checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
        deliver=jobs.outbox_delivery(spark, f"{folder}/outbox", "national"), trigger=AT_ONCE))
    if path_exists(spark, f"{folder}/snapshots"):
        return latest_snapshot_rows(spark, f"{folder}/snapshots").drop("batch_id")
    empty = spark.createDataFrame([], "topic string, polarity_sum bigint, n_posts bigint, history_posts bigint")
    return replay.backfilled_report(empty, tables.topics)


def replay_snapshots(spark: SparkSession, tables_dir: str, seconds: int = DAY_SECONDS) -> DataFrame:
    """The national means after every interval of arrivals, rebuilt from the stored posts."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "replay_snapshots")
    write_arrival_log(tables.post_log, f"{folder}/log")
    run_all_batches(replay.start_snapshot_replay(
        arrival_stream(spark, f"{folder}/log", POST_LOG_SCHEMA, seconds), tables.topics, tables.lexicon,
        checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots", seconds=seconds, trigger=AT_ONCE))
    if path_exists(spark, f"{folder}/snapshots"):
        return read_snapshots(spark, f"{folder}/snapshots").drop("batch_id")
    return spark.createDataFrame([], "batch_end timestamp, topic string, polarity_sum bigint, n_posts bigint, sentiment double")


def stored_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a stopped national stream left behind: the totals in its checkpoint beside its last snapshot."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "stored_state_report")
    run_until_caught_up(jobs.start_national_sentiment(
        table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon, checkpoint=f"{folder}/checkpoint",
        snapshot_path=f"{folder}/snapshots", trigger=UNTIL_CAUGHT_UP))
    return state_report(spark, f"{folder}/checkpoint", f"{folder}/snapshots", tables.topics)


BACKFILLED_SENTIMENT_STREAM_SQL = scored_over(
    "SELECT post_id, received_at AS ts, text, lang, user_location, CAST(NULL AS VARCHAR) AS tag FROM post_log") + """
, totals AS (SELECT topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts,
                    count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-09-21 00:00:00+00')::BIGINT AS history_posts FROM enriched GROUP BY topic)
SELECT tl.topic, coalesce(history_posts, 0)::BIGINT AS history_posts, coalesce(polarity_sum, 0)::BIGINT AS polarity_sum,
       coalesce(n_posts, 0)::BIGINT AS n_posts, coalesce(polarity_sum::DOUBLE / n_posts, 0.0) AS sentiment
FROM topic_list tl LEFT JOIN totals t ON t.topic = tl.topic
"""

REPLAY_SNAPSHOTS_SQL = scored_over(
    "SELECT post_id, received_at AS ts, text, lang, user_location, CAST(NULL AS VARCHAR) AS tag FROM post_log") + """
, ends AS (SELECT DISTINCT to_timestamp((floor(epoch(received_at) / 86400) + 1) * 86400) AS batch_end FROM post_log),
cells AS (SELECT e.batch_end, tl.topic, coalesce(sum(p.polarity), 0)::BIGINT AS polarity_sum, count(p.polarity)::BIGINT AS n_posts
          FROM ends e CROSS JOIN topic_list tl LEFT JOIN enriched p ON p.topic = tl.topic AND p.ts < e.batch_end GROUP BY ALL)
SELECT batch_end, topic, polarity_sum, n_posts, coalesce(polarity_sum::DOUBLE / nullif(n_posts, 0), 0.0) AS sentiment
FROM cells WHERE batch_end > (SELECT min(ts) FROM enriched)
"""

STORED_STATE_REPORT_SQL = SCORED_POSTS_SQL + """
, totals AS (SELECT topic, sum(polarity)::BIGINT AS s, count(*)::BIGINT AS n FROM enriched GROUP BY topic)
SELECT tl.topic, coalesce(s, 0)::BIGINT AS polarity_sum, coalesce(n, 0)::BIGINT AS n_posts,
       coalesce(s, 0)::BIGINT AS published_polarity_sum, coalesce(n, 0)::BIGINT AS published_n_posts, true AS in_step
FROM topic_list tl LEFT JOIN totals t ON t.topic = tl.topic
"""
