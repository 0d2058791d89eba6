"""Streams split into micro-batches, stopped and restarted, end at the batch results."""

import logging

import pytest
from pyspark.sql import functions as F

from tidings.plans.national import national_totals
from tidings.plans.regional import grid_report, regional_totals
from tidings.operators.aggregates import fill_topics
from tidings.sources.feed import ingest_feed
from tidings.sources.tables import POST_LOG_SCHEMA, FEED_JSON_SCHEMA, TableSet
from tidings.streaming import sentiment as jobs
from tidings.streaming.jobs import UNTIL_CAUGHT_UP, latest_snapshot_rows, publish_batch, read_snapshots, \
    run_until_caught_up
from tidings.streaming.sources import file_stream

from helpers import as_bag


def chunks(df, n):
    """Split a table into ``n`` parts by arrival time."""
    bounds = df.approxQuantile("received_epoch", [i / n for i in range(1, n)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    return [df.filter((F.col("received_epoch") > lo) & (F.col("received_epoch") <= hi)).drop("received_epoch")
            for lo, hi in zip(edges, edges[1:])]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return TableSet(spark, sf001)


def with_epoch(df):
    return df.withColumn("received_epoch", F.unix_micros("received_at").cast("double"))


def test_national_stream_restarts_equal_batch(spark, tables, tmp_path, caplog):
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    delivered = []

    def flaky(batch_id, payload):
        delivered.append((batch_id, payload))
        if batch_id == 1:
            raise ConnectionError("dashboard unreachable")

    parts = chunks(with_epoch(tables.post_log), 3)
    counts = []
    with caplog.at_level(logging.ERROR, logger="tidings.streaming.jobs"):
        for part in parts:
            part.write.mode("append").parquet(source)
            q = jobs.start_national_sentiment(file_stream(spark, source, POST_LOG_SCHEMA), tables.topics,
                                              tables.lexicon, checkpoint=f"{folder}/cp",
                                              snapshot_path=f"{folder}/snap", deliver=flaky, trigger=UNTIL_CAUGHT_UP)
            run_until_caught_up(q)
            counts.append(read_snapshots(spark, f"{folder}/snap").select("batch_id").distinct().count())
    assert counts == [1, 2, 3]
    assert "delivery of snapshot 1 failed" in caplog.text
    assert [b for b, _ in delivered] == [0, 1, 2]
    final = latest_snapshot_rows(spark, f"{folder}/snap").select("topic", "polarity_sum", "n_posts", "sentiment")
    batch = fill_topics(national_totals(tables), tables.topics).select("topic", "polarity_sum", "n_posts", "sentiment")
    assert as_bag(final.collect()) == as_bag(batch.collect())
    last_payload = delivered[-1][1]
    assert last_payload.startswith(f"{tables.topics.fields[0]}=")
    # n_posts never decreases as batch ids grow.
    history = read_snapshots(spark, f"{folder}/snap").orderBy("batch_id").collect()
    for topic in tables.topics.names:
        seq = [r["n_posts"] for r in history if r["topic"] == topic]
        assert seq == sorted(seq)
    # A restart with no new input publishes nothing.
    q = jobs.start_national_sentiment(file_stream(spark, source, POST_LOG_SCHEMA), tables.topics, tables.lexicon,
                                      checkpoint=f"{folder}/cp", snapshot_path=f"{folder}/snap",
                                      trigger=UNTIL_CAUGHT_UP)
    run_until_caught_up(q)
    assert read_snapshots(spark, f"{folder}/snap").select("batch_id").distinct().count() == 3


def test_regional_stream_in_many_batches_equals_batch(spark, tables, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    for part in chunks(with_epoch(tables.post_log), 4):
        part.write.mode("append").parquet(source)
    q = jobs.start_regional_sentiment(file_stream(spark, source, POST_LOG_SCHEMA, max_files_per_trigger=1),
                                      tables.topics, tables.lexicon, tables.regions, checkpoint=f"{folder}/cp",
                                      snapshot_path=f"{folder}/snap", trigger=UNTIL_CAUGHT_UP)
    run_until_caught_up(q)
    assert read_snapshots(spark, f"{folder}/snap").select("batch_id").distinct().count() >= 2
    final = latest_snapshot_rows(spark, f"{folder}/snap").drop("batch_id")
    batch = grid_report(regional_totals(tables), tables.regions, tables.topics)
    cols = ["region", "topic", "polarity_sum", "n_posts", "sentiment", "leader"]
    assert as_bag(final.select(*cols).collect()) == as_bag(batch.select(*cols).collect())


def test_replayed_batch_overwrites_its_snapshot(spark, tmp_path):
    path = str(tmp_path / "snap")
    totals = spark.createDataFrame([("Alpha", 1, 2)], "topic string, polarity_sum bigint, n_posts bigint")
    handler = publish_batch(lambda t: t, path)
    handler(totals, 0)
    handler(totals, 1)
    handler(totals.withColumn("n_posts", F.lit(3).cast("bigint")), 1)
    handler(totals.limit(0), 2)
    rows = sorted((r["batch_id"], r["n_posts"]) for r in read_snapshots(spark, path).collect())
    assert rows == [(0, 2), (1, 3)]


def test_feed_ingest_stream_matches_batch_with_redeliveries(spark, tables, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    feed = with_epoch(tables.feed_json)
    parts = chunks(feed, 3)
    # Deliver the first part again inside the last one, as a feed replay would.
    parts[2] = parts[2].unionByName(parts[0])
    for part in parts:
        part.write.mode("append").parquet(source)
        run_until_caught_up(jobs.start_feed_ingest(file_stream(spark, source, FEED_JSON_SCHEMA), f"{folder}/posts",
                                                   f"{folder}/quarantine", f"{folder}/cp", trigger=UNTIL_CAUGHT_UP))
    streamed = spark.read.parquet(f"{folder}/posts")
    batch, rejects = ingest_feed(tables.feed_json, str(tmp_path / "b_posts"), str(tmp_path / "b_quarantine"))
    cols = ["seq", "post_id", "text", "lang", "user_location", "received_at"]
    assert as_bag(streamed.select(*cols).collect()) == as_bag(batch.select(*cols).collect())
    assert spark.read.parquet(f"{folder}/quarantine").count() == rejects.count()


def test_line_stream_equals_batch_totals(spark, tables, tmp_path):
    from tidings.plans.relay import line_totals
    from tidings.sources.tables import RELAY_LINES_SCHEMA

    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    for part in chunks(with_epoch(tables.relay_lines), 2):
        part.write.mode("append").parquet(source)
        q = jobs.start_line_sentiment(file_stream(spark, source, RELAY_LINES_SCHEMA), tables.topics, tables.lexicon,
                                      tables.regions, checkpoint=f"{folder}/cp", snapshot_path=f"{folder}/snap",
                                      trigger=UNTIL_CAUGHT_UP)
        run_until_caught_up(q)
    final = latest_snapshot_rows(spark, f"{folder}/snap").select("region", "topic", "polarity_sum", "n_posts")
    assert as_bag(final.collect()) == as_bag(line_totals(tables.relay_lines, tables).collect())
