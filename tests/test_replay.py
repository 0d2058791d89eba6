"""Streams in order of arrival, totals begun at a backfill, and stored state, also across stops and failures."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidings.operators.sentiment import lexicon_scorer
from tidings.plans import insight, national
from tidings.sources.tables import POST_LOG_SCHEMA, TableSet
from tidings.streaming import replay
from tidings.streaming import sentiment as jobs
from tidings.streaming.arrivals import DAY_SECONDS, ArrivalSource, arrival_stream, write_arrival_log
from tidings.streaming.jobs import AT_ONCE, latest_snapshot_rows, read_snapshots, run_all_batches
from tidings.streaming.state import latest_stored_batch, state_report

from helpers import make_lexicon, make_topics

UTC = dt.timezone.utc


def at(hour, minute=0):
    return dt.datetime(2026, 9, 7, hour, minute, tzinfo=UTC)


def post_rows(spark, *posts):
    """Made-up posts given as (text, received_at)."""
    return spark.createDataFrame([(i, at(0), text, "en", None, received) for i, (text, received) in enumerate(posts)], POST_LOG_SCHEMA)


POSTS = [("alpha good", at(3)), ("beta bad", at(1)), ("alpha bad", at(1, 59)), ("nothing", at(5)), ("beta good", None),
         ("alpha", at(9)), ("gamma great", at(9, 30))]


def texts_by_batch(spark, folder, log, stop_after=None):
    seen = {}

    def note(batch, batch_id):
        if stop_after is not None and batch_id > stop_after:
            raise RuntimeError("made-up crash")
        seen[batch_id] = sorted(r.text for r in batch.collect())

    query = (arrival_stream(spark, log, POST_LOG_SCHEMA, seconds=7200).writeStream.foreachBatch(note)
             .option("checkpointLocation", f"{folder}/cp").trigger(**AT_ONCE).start())
    if stop_after is None:
        run_all_batches(query)
    else:
        with pytest.raises(Exception, match="made-up crash"):
            query.processAllAvailable()
    return seen


def test_each_batch_holds_one_interval_of_arrivals_and_a_restart_goes_on(spark, tmp_path):
    log = str(tmp_path / "log")
    write_arrival_log(post_rows(spark, *POSTS).repartition(3), log)
    first = texts_by_batch(spark, tmp_path, log, stop_after=1)
    assert first == {0: ["beta good"], 1: ["alpha bad", "beta bad"]}
    rest = texts_by_batch(spark, tmp_path, log)
    assert rest == {2: ["alpha good"], 3: ["nothing"], 4: ["alpha", "gamma great"]}
    assert texts_by_batch(spark, tmp_path, log) == {}


def test_one_interval_is_read_by_many_tasks(spark, tmp_path):
    log = str(tmp_path / "log")
    posts = spark.range(100_000).selectExpr(
        "id as post_id", "timestamp '2026-09-07 03:00:00' as ts", "sha2(string(id), 512) as text", "'en' as lang",
        "string(null) as user_location", "timestamp_seconds(1788750000 + id % 3600) as received_at")
    write_arrival_log(posts, log)
    reader = ArrivalSource({"path": log, "seconds": str(DAY_SECONDS)}).streamReader(posts.schema)
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    rows = [sum(batch.num_rows for batch in reader.read(part)) for part in parts]
    assert sum(rows) == 100_000 and max(rows) <= 25_000


@pytest.mark.parametrize("start", [at(0), at(1, 30), at(4), at(23)])
def test_backfill_and_stream_add_up_wherever_they_meet(spark, tmp_path, start):
    topics, lexicon, folder = make_topics(spark), make_lexicon(spark), str(tmp_path)
    posts = post_rows(spark, *[(text, received or at(0)) for text, received in POSTS])
    write_arrival_log(posts.where(F.col("received_at") >= F.lit(start)), f"{folder}/log")
    for _ in range(2):  # the second run restarts the finished stream and finds the history stored
        replay.store_history(posts.where(F.col("received_at") < F.lit(start)), topics, lexicon, f"{folder}/history")
        run_all_batches(replay.start_backfilled_sentiment(
            arrival_stream(spark, f"{folder}/log", POST_LOG_SCHEMA, 3600), topics, lexicon, history_path=f"{folder}/history",
            checkpoint=f"{folder}/cp", snapshot_path=f"{folder}/snap", trigger=AT_ONCE))
    rows = {r.topic: r for r in latest_snapshot_rows(spark, f"{folder}/snap").collect()}
    assert {t: (r.polarity_sum, r.n_posts) for t, r in rows.items()} == {"Alpha": (0, 3), "Beta": (0, 2), "Gamma": (1, 1)}
    before = [text.split()[0].capitalize() for text, received in POSTS if (received or at(0)) < start]
    assert {t: r.history_posts for t, r in rows.items()} == {t: before.count(t) for t in rows}


def test_replayed_snapshots_start_at_the_first_counted_post(spark, tmp_path):
    posts = post_rows(spark, ("nothing", at(1)), ("alpha good", at(3)), ("nothing", at(7)), ("alpha bad", at(9)))
    write_arrival_log(posts, str(tmp_path / "log"))
    run_all_batches(replay.start_snapshot_replay(
        arrival_stream(spark, str(tmp_path / "log"), POST_LOG_SCHEMA, 3600), make_topics(spark), make_lexicon(spark),
        checkpoint=str(tmp_path / "cp"), snapshot_path=str(tmp_path / "snap"), seconds=3600, trigger=AT_ONCE))
    got = read_snapshots(spark, str(tmp_path / "snap")).where("topic = 'Alpha'").select(
        F.date_format("batch_end", "HH:mm"), "polarity_sum", "n_posts").collect()
    assert sorted(map(tuple, got)) == [("04:00", 1, 1), ("08:00", 1, 1), ("10:00", 0, 2)]


def test_state_report_shows_a_batch_that_was_stored_but_not_published(spark, tmp_path, monkeypatch):
    topics, lexicon, folder = make_topics(spark), make_lexicon(spark), str(tmp_path)
    write_arrival_log(post_rows(spark, ("alpha good", at(1)), ("beta bad", at(1)), ("beta good", at(3))), f"{folder}/log")

    def start():
        return jobs.start_national_sentiment(arrival_stream(spark, f"{folder}/log", POST_LOG_SCHEMA, 3600), topics, lexicon,
                                             checkpoint=f"{folder}/cp", snapshot_path=f"{folder}/snap", trigger=AT_ONCE)

    def crashing(topics):
        def report(totals):
            if totals.agg(F.sum("n_posts")).first()[0] == 3:
                raise RuntimeError("made-up crash before publishing")
            return national_report(topics)(totals)
        return report

    assert latest_stored_batch(spark, f"{folder}/cp") is None
    national_report = jobs.national_report
    monkeypatch.setattr(jobs, "national_report", crashing)
    with pytest.raises(Exception, match="made-up crash"):
        start().processAllAvailable()
    monkeypatch.undo()
    for _ in range(2):  # reporting changes nothing
        rows = {r.topic: tuple(r)[1:] for r in state_report(spark, f"{folder}/cp", f"{folder}/snap", topics).collect()}
        assert rows == {"Alpha": (1, 1, 1, 1, True), "Beta": (0, 2, -1, 1, False), "Gamma": (0, 0, 0, 0, True)}
    run_all_batches(start())
    rows = state_report(spark, f"{folder}/cp", f"{folder}/snap", topics).collect()
    assert all(r.in_step for r in rows) and sum(r.n_posts for r in rows) == 3


@F.pandas_udf(DoubleType())
def prefers_length(text: pd.Series) -> pd.Series:
    """A scorer that likes long posts."""
    return (text.str.len() > 10) * 0.5


def test_any_scorer_works_in_batch_and_on_a_stream(spark, tmp_path):
    topics, lexicon = make_topics(spark), make_lexicon(spark)
    posts = post_rows(spark, ("Alpha, short", at(1)), ("alpha!!", at(1)), ("BETA 12345", at(2)))
    write_arrival_log(posts, str(tmp_path / "log"))
    run_all_batches(jobs.start_national_sentiment(
        arrival_stream(spark, str(tmp_path / "log"), POST_LOG_SCHEMA), topics, lexicon, checkpoint=str(tmp_path / "cp"),
        snapshot_path=str(tmp_path / "snap"), scorer=prefers_length, trigger=AT_ONCE))
    got = {r.topic: (r.polarity_sum, r.n_posts) for r in latest_snapshot_rows(spark, str(tmp_path / "snap")).collect()}
    assert got == {"Alpha": (1, 2), "Beta": (0, 1), "Gamma": (0, 0)}


def test_the_present_scorer_as_candidate_changes_no_post(spark, sf001):
    rows = insight.scorer_comparison(spark, sf001, lexicon_scorer(TableSet(spark, sf001).lexicon)).collect()
    assert rows and all(r.polarity == r.new_polarity for r in rows)
    counted = {r.topic: r.n_posts for r in national.national_sentiment(spark, sf001).collect()}
    for topic, n_posts in counted.items():
        assert sum(r.n_posts for r in rows if r.topic == topic) == n_posts
