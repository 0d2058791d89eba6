"""Streaming jobs run over a stored table until they have caught up.

Each function streams one stored table until everything present is processed:
as files with an ``availableNow`` trigger, or in order of arrival from an
arrival log.  A deployment runs the same ``start_*`` job with the default
2-second processing-time trigger.  Every run takes its own checkpoint and
output folders below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.aggregates import with_mean
from tidings.plans.feed import FEED_INGEST_SQL
from tidings.plans.national import NATIONAL_SENTIMENT_SQL, TOPIC_TOTALS_SQL
from tidings.plans.regional import REGION_TOPIC_TOTALS_SQL, REGIONAL_SENTIMENT_SQL
from tidings.plans.sql_common import (FEED_POSTS_SOURCE, GRID_TEMPLATE, NATIONAL_TEMPLATE, RELAY_SOURCE,
                                      SCORED_POSTS_SQL, scored_over)
from tidings.session import run_folder
from tidings.sources.feed import INGESTED_SCHEMA, path_exists
from tidings.sources.relay import write_lines
from tidings.sources.tables import FEED_JSON_SCHEMA, POST_LOG_SCHEMA, TableSet
from tidings.streaming import sentiment as jobs
from tidings.streaming.arrivals import DAY_SECONDS, arrival_stream, write_arrival_log
from tidings.streaming.jobs import (AT_ONCE, DEFAULT_TRIGGER, UNTIL_CAUGHT_UP, latest_snapshot_rows, read_snapshots,
                                   run_all_batches, run_until_caught_up)
from tidings.streaming.sources import file_stream, table_stream


def _drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        run_until_caught_up(q)


def _last_published(spark: SparkSession, folder: str, keys: str, report=lambda totals: totals) -> DataFrame:
    """The newest snapshot of a job, or the report of no posts when it never published one."""
    if path_exists(spark, f"{folder}/snapshots"):
        return latest_snapshot_rows(spark, f"{folder}/snapshots")
    return report(spark.createDataFrame([], f"{keys}, polarity_sum bigint, n_posts bigint"))


def national_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last published national snapshot after streaming the whole post log; payloads go to an outbox table."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "national_sentiment_stream")
    deliver = jobs.outbox_delivery(spark, f"{folder}/outbox", "national")
    _drain(jobs.start_national_sentiment(table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon,
                                         checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
                                         deliver=deliver, trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "topic string", jobs.national_report(tables.topics)).select(
        "topic", "polarity_sum", "n_posts", "sentiment")


def stream_micro_batches(spark: SparkSession, tables_dir: str, seconds: int = 7 * DAY_SECONDS) -> DataFrame:
    """The national stream on its deployed 2-second trigger, with the posts of one week of arrivals in each micro-batch.

    The query runs until everything present has been processed, then stops;
    the result is the last published snapshot.
    """
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "stream_micro_batches")
    write_arrival_log(tables.post_log, f"{folder}/log")
    run_all_batches(jobs.start_national_sentiment(
        arrival_stream(spark, f"{folder}/log", POST_LOG_SCHEMA, seconds), tables.topics, tables.lexicon,
        checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots", trigger=DEFAULT_TRIGGER))
    return _last_published(spark, folder, "topic string", jobs.national_report(tables.topics)).select(
        "topic", "polarity_sum", "n_posts", "sentiment")


def regional_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last published regional grid after streaming the whole post log."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "regional_sentiment_stream")
    deliver = jobs.outbox_delivery(spark, f"{folder}/outbox", "regional")
    _drain(jobs.start_regional_sentiment(table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon,
                                         tables.regions, checkpoint=f"{folder}/checkpoint",
                                         snapshot_path=f"{folder}/snapshots", deliver=deliver,
                                         trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "region string, topic string", jobs.regional_report(tables.topics, tables.regions)).select(
        "region", "topic", "polarity_sum", "n_posts", "sentiment", "leader")


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole snapshot table written by the national stream, one partition per batch id."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "publish_snapshot")
    _drain(jobs.start_national_sentiment(table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon,
                                         checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
                                         trigger=UNTIL_CAUGHT_UP))
    if not path_exists(spark, f"{folder}/snapshots"):
        return spark.createDataFrame([], "batch_id bigint, topic string, polarity_sum bigint, n_posts bigint, sentiment double")
    return read_snapshots(spark, f"{folder}/snapshots").select("batch_id", "topic", "polarity_sum", "n_posts",
                                                               "sentiment")


def stream_topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time per-topic totals after streaming the whole post log."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "stream_topic_totals")
    _drain(jobs.start_topic_totals(table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon,
                                   checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
                                   trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "topic string").select("topic", "polarity_sum", "n_posts")


def stream_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time region x topic totals after streaming the whole post log."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "stream_region_totals")
    _drain(jobs.start_region_totals(table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon,
                                    tables.regions, checkpoint=f"{folder}/checkpoint",
                                    snapshot_path=f"{folder}/snapshots", trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "region string, topic string").select("region", "topic", "polarity_sum", "n_posts")


def stream_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals run, stopped and restarted on its checkpoint; the restart adds nothing."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "stream_checkpoint")
    for _ in range(2):
        _drain(jobs.start_topic_totals(table_stream(spark, tables_dir, "post_log"), tables.topics, tables.lexicon,
                                       checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
                                       trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "topic string").select("topic", "polarity_sum", "n_posts")


def regional_line_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region x topic totals and means of tagged relay lines, streamed and checkpointed."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "regional_line_sentiment")
    _drain(jobs.start_line_sentiment(table_stream(spark, tables_dir, "relay_lines"), tables.topics, tables.lexicon,
                                     tables.regions, checkpoint=f"{folder}/checkpoint",
                                     snapshot_path=f"{folder}/snapshots", trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "region string, topic string", with_mean).select(
        "region", "topic", "polarity_sum", "n_posts", "sentiment")


def national_line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and mean per topic of all relayed lines, read as a stream from a folder of text files.

    The view ``topics`` follows the stream; payloads go to an outbox table.
    """
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "national_line_stream")
    write_lines(tables.relay_lines, f"{folder}/lines", "value")
    _drain(jobs.start_national_lines(file_stream(spark, f"{folder}/lines", "value string", fmt="text"), tables.topics,
                                     tables.lexicon, checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
                                     deliver=jobs.outbox_delivery(spark, f"{folder}/outbox", "national"),
                                     trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "topic string", with_mean).select("topic", "polarity_sum", "n_posts", "sentiment")


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags used in most English posts, after streaming the whole post log."""
    folder = run_folder(spark, "top_hashtags")
    _drain(jobs.start_top_hashtags(table_stream(spark, tables_dir, "post_log"), checkpoint=f"{folder}/checkpoint",
                                   snapshot_path=f"{folder}/snapshots",
                                   deliver=jobs.outbox_delivery(spark, f"{folder}/outbox", "hashtags"),
                                   trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "hashtag string", jobs.top_hashtags).select("rank", "hashtag", "n_posts")


def stream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay lines copied by a checkpointed stream, one row per input row."""
    folder = run_folder(spark, "stream_lines")
    _drain(jobs.start_line_copy(table_stream(spark, tables_dir, "relay_lines"), f"{folder}/lines",
                                f"{folder}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    return spark.read.parquet(f"{folder}/lines").select("line_id", "value")


def feed_ingest_stream(spark: SparkSession, tables_dir: str, seconds: int = 14 * DAY_SECONDS) -> DataFrame:
    """Post table appended by the continuous feed ingest in order of arrival, one row per accepted sequence number."""
    folder = run_folder(spark, "feed_ingest_stream")
    write_arrival_log(TableSet(spark, tables_dir).feed_json, f"{folder}/log")
    run_all_batches(jobs.start_feed_ingest(
        arrival_stream(spark, f"{folder}/log", FEED_JSON_SCHEMA, seconds), f"{folder}/posts", f"{folder}/quarantine",
        f"{folder}/checkpoint", trigger=AT_ONCE))
    if not path_exists(spark, f"{folder}/posts"):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{folder}/posts").drop("seq_block")


def feed_national_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed to national means per topic, through the relay and the checkpointed stream job."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "feed_national_sentiment")
    _drain(jobs.start_feed_national(table_stream(spark, tables_dir, "feed_json"), tables.topics, tables.lexicon,
                                    checkpoint_root=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots",
                                    quarantine_path=f"{folder}/quarantine", trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "topic string", jobs.national_report(tables.topics)).select(
        "topic", "polarity_sum", "n_posts", "sentiment")


def feed_regional_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed to the region x topic grid with leaders, through tagged relay lines."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "feed_regional_sentiment")
    _drain(jobs.start_feed_regional(table_stream(spark, tables_dir, "feed_json"), tables.topics, tables.lexicon,
                                    tables.regions, checkpoint_root=f"{folder}/checkpoint",
                                    snapshot_path=f"{folder}/snapshots", quarantine_path=f"{folder}/quarantine",
                                    trigger=UNTIL_CAUGHT_UP))
    return _last_published(spark, folder, "region string, topic string", jobs.regional_report(tables.topics, tables.regions)).select(
        "region", "topic", "polarity_sum", "n_posts", "sentiment", "leader")


# Relational statements of the streams' final results, in DuckDB SQL.  Any
# split into micro-batches ends at these; the snapshot table as a whole
# depends on the split and has no fixed statement.
NATIONAL_SENTIMENT_STREAM_SQL = NATIONAL_SENTIMENT_SQL
REGIONAL_SENTIMENT_STREAM_SQL = REGIONAL_SENTIMENT_SQL
STREAM_MICRO_BATCHES_SQL = NATIONAL_SENTIMENT_SQL
STREAM_TOPIC_TOTALS_SQL = TOPIC_TOTALS_SQL
STREAM_REGION_TOTALS_SQL = REGION_TOPIC_TOTALS_SQL
STREAM_CHECKPOINT_SQL = TOPIC_TOTALS_SQL
STREAM_LINES_SQL = "SELECT line_id, value FROM relay_lines"
FEED_INGEST_STREAM_SQL = FEED_INGEST_SQL

FEED_NATIONAL_SENTIMENT_SQL = scored_over(FEED_POSTS_SOURCE) + NATIONAL_TEMPLATE.format(rows="enriched")

FEED_REGIONAL_SENTIMENT_SQL = scored_over(FEED_POSTS_SOURCE) + GRID_TEMPLATE.format(
    cells="SELECT region, topic, polarity FROM enriched WHERE region IS NOT NULL") + """
SELECT g.region, g.topic, g.polarity_sum, g.n_posts, g.sentiment, l.leader
FROM grid g JOIN leaders l ON g.region = l.region
"""

# Every line break inside a stored value starts a line of its own.
_LINES = r"(SELECT line_id, received_at, unnest(regexp_split_to_array(value, '\r\n|\n|\r')) AS value FROM relay_lines)"

NATIONAL_LINE_STREAM_SQL = scored_over(RELAY_SOURCE.replace("relay_lines", _LINES)) + """
SELECT topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts, sum(polarity)::DOUBLE / count(*) AS sentiment
FROM enriched GROUP BY topic
"""

TOP_HASHTAGS_SQL = SCORED_POSTS_SQL + """
, tags AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(clean), '#[a-z]+')) AS hashtag FROM base WHERE lang = 'en'),
counts AS (SELECT hashtag, count(*)::BIGINT AS n_posts FROM tags GROUP BY hashtag)
SELECT row_number() OVER (ORDER BY n_posts DESC, hashtag)::INTEGER AS rank, hashtag, n_posts
FROM counts ORDER BY rank LIMIT 10
"""
