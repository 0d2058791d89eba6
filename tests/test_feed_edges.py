"""Feed records and streams at their edges: invalid JSON, late files, empty results, folders behind a URI."""

import pytest
from helpers import as_bag
from pyspark.sql import functions as F

from tidings.plans import national, streams
from tidings.plans.quality import repost_key
from tidings.sources.feed import ingest_feed, parse_posts
from tidings.sources.tables import FEED_JSON_SCHEMA, read_table
from tidings.streaming import sentiment as jobs
from tidings.streaming.jobs import UNTIL_CAUGHT_UP, run_until_caught_up
from tidings.streaming.sources import file_stream


@pytest.mark.parametrize("value, accepted", [
    ('{"text":"a"}', True), (' {"text":"a"} ', True), ('{"text":"a"} junk', False), ('{"text":"a"}{"text":"b"}', False),
    ('{"text":"a"},{"text":"b"}', False), ('{"text":"a"}],[1', False), ('{"text":"a"},1]', False),
    ('{"text":"a","id":1,"id":2}', True), ('{"text":"a","user":{"id":1,"id":1}}', True), ('{"text":1,"text":"a"}', True), ('{"text":"a"}]', False), ('{"text":"a"},"w":1', False), ('{"text":', False), (None, False)])
def test_only_whole_json_objects_are_posts(spark, value, accepted):
    feed = spark.createDataFrame([(1, None, value)], FEED_JSON_SCHEMA)
    assert parse_posts(feed).count() == accepted


def test_the_last_of_repeated_keys_counts(spark):
    feed = spark.createDataFrame([(1, None, '{"text":"a","id":1,"id":2,"text":"b"}')], FEED_JSON_SCHEMA)
    assert [(r.post_id, r.text) for r in parse_posts(feed).collect()] == [(2, "b")]


def test_ingest_compares_with_stored_records_of_the_same_range_only(spark, tmp_path):
    value = '{"text":"a"}'
    paths = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    for seqs in ([1, 2, 30_000_001], [2, 3, -5], [30_000_001, 30_000_002, 1], []):
        feed = spark.createDataFrame([(seq, None, value) for seq in seqs], FEED_JSON_SCHEMA)
        posts, rejects = ingest_feed(feed, *paths)
    assert sorted(r.seq for r in posts.collect()) == [-5, 1, 2, 3, 30_000_001, 30_000_002]
    assert rejects.count() == 0


def test_feed_ingest_takes_files_in_any_order(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_json")
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    for part in (2, 0, 1, 0):  # every part spans the whole period, and one comes twice
        feed.where(F.col("seq") % 3 == part).write.mode("append").parquet(source)
        run_until_caught_up(jobs.start_feed_ingest(file_stream(spark, source, FEED_JSON_SCHEMA), f"{folder}/posts",
                                                   f"{folder}/quarantine", f"{folder}/cp", trigger=UNTIL_CAUGHT_UP))
    posts, rejects = ingest_feed(feed, str(tmp_path / "posts"), str(tmp_path / "quarantine"))
    assert as_bag(spark.read.parquet(f"{folder}/posts").drop("seq_block").collect()) == as_bag(posts.collect())
    assert as_bag(spark.read.parquet(f"{folder}/quarantine").drop("seq_block").collect()) == as_bag(rejects.collect())


@pytest.fixture(scope="module")
def changed_tables(spark, sf001, tmp_path_factory):
    """The dictionaries with a post log stored as a folder of two files, and one without any known topic."""
    folders = []
    for name, text in (("parts", F.col("text")), ("no-topic", F.lit("quiet day"))):
        folder = str(tmp_path_factory.mktemp(name))
        for table in ("topic_list", "topic_terms", "region_names", "region_aliases", "gate_fragments", "lexicon"):
            spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        read_table(spark, sf001, "post_log").withColumn("text", text).repartition(2).write.parquet(f"{folder}/post_log.parquet")
        folders.append(folder)
    return folders


def test_stream_reads_a_table_folder_behind_a_uri(spark, changed_tables):
    folder = f"file://{changed_tables[0]}"
    assert as_bag(streams.stream_topic_totals(spark, folder).collect()) == as_bag(national.topic_totals(spark, folder).select(
        "topic", "polarity_sum", "n_posts").collect())


def test_streams_without_a_classified_post(spark, changed_tables):
    folder = changed_tables[1]
    assert {(r.n_posts, r.sentiment) for r in streams.national_sentiment_stream(spark, folder).collect()} == {(0, 0.0)}
    assert streams.regional_sentiment_stream(spark, folder).count() == 30
    for job in (streams.publish_snapshot, streams.stream_topic_totals, streams.stream_region_totals, streams.stream_checkpoint):
        assert job(spark, folder).count() == 0


@pytest.mark.parametrize("text, tokens", [
    ("RT @some_one7: granite is good", ["granite", "is", "good"]), ("RT @__7: granite", ["granite"]),
    ("RT granite is good", ["rt", "granite", "is", "good"]), ("granite", ["granite"])])
def test_repost_prefix(spark, text, tokens):
    assert spark.createDataFrame([(text,)], "text string").select(repost_key(F.col("text")).alias("k")).first().k == tokens
