"""Reports that are kept up to date: daily totals, the line stream with its view, and top hashtags."""

import datetime as dt
import json
import logging

from tidings.plans.history import daily_totals, load_arrival_day, store_by_arrival_day
from tidings.sources.tables import POST_LOG_SCHEMA
from tidings.streaming import sentiment as jobs
from tidings.streaming.jobs import UNTIL_CAUGHT_UP, latest_snapshot_rows, run_until_caught_up
from tidings.streaming.sources import file_stream

from helpers import make_lexicon, make_regions, make_topics


class Tables:
    """Made-up posts with the small test dictionaries."""

    def __init__(self, spark, posts):
        self.post_log = spark.createDataFrame(posts, POST_LOG_SCHEMA)
        self.topics, self.regions, self.lexicon = make_topics(spark), make_regions(spark), make_lexicon(spark)


def at(day, hour=12):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_daily_totals_take_days_in_any_order_and_again(spark, tmp_path):
    tables = Tables(spark, [
        (1, at(1), "alpha good", "en", "northland", at(1)),
        (2, at(1, 23), "alpha terrible", "en", "northland", at(2, 0)),
        (3, at(2), "beta", "en", None, at(2)),
        (4, at(2), "beta good", "en", None, None),
        (5, at(2), "nothing tracked", "en", None, at(3)),
    ])
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    for name, order in (("a", [first, second, None]), ("b", [None, second, dt.date(2024, 3, 3), first, second, first])):
        path = str(tmp_path / name)
        by_day = store_by_arrival_day(tables.post_log, f"{path}-posts") if name == "b" else None
        for day in order:
            load_arrival_day(tables, day, path, by_day)
        assert {tuple(r) for r in daily_totals(spark, path).collect()} == {
            (first, "NO", "Alpha", 0, 2, 0.0), (second, None, "Beta", 1, 2, 0.5)}


def test_line_stream_restarts_and_its_view_follows(spark, tmp_path, caplog):
    source, folder = tmp_path / "lines", str(tmp_path / "job")
    source.mkdir()
    shown, sent = [], []

    def unreachable(batch_id, payload):
        sent.append(payload)
        raise ConnectionError("dashboard unreachable")

    # Made-up lines: tagged, tagged with an unknown code, with a tab, with a comma in the word, without a topic.
    batches = ["Alpha good [NO]\nalpha\tbad [ZZ]\r\nalpha, great\n", "BETA good\rbeta\n\nnothing\n"]
    with caplog.at_level(logging.ERROR, logger="tidings.streaming.jobs"):
        for i, text in enumerate(batches):
            (source / f"{i}.txt").write_bytes(text.encode())
            run_until_caught_up(jobs.start_national_lines(
                file_stream(spark, str(source), "value string", fmt="text"), make_topics(spark), make_lexicon(spark),
                checkpoint=f"{folder}/checkpoint", snapshot_path=f"{folder}/snapshots", view="line_topics",
                show=lambda rows: shown.append([tuple(r) for r in rows]), deliver=unreachable, trigger=UNTIL_CAUGHT_UP))
    assert shown == [[("Alpha", 0.0)], [("Alpha", 0.0), ("Beta", 0.5)]]
    assert sorted(tuple(r) for r in spark.table("line_topics").collect()) == shown[-1]
    assert sent == ["alpha=0.0&beta=0.0&gamma=0.0", "alpha=0.0&beta=0.5&gamma=0.0"]
    assert caplog.text.count("the stream goes on") == 2


def test_top_hashtags_resume_and_break_ties(spark, tmp_path):
    source, folder = str(tmp_path / "posts"), str(tmp_path / "job")
    sent = []
    # Made-up posts; letters name the ten hashtags that tie behind the leader.
    batches = [[("#Vote2026 #vote #debate#meadow", "en"), ("#vote", "de"), (None, "en")],
               [("#VOTE", "en"), (" ".join(f"#{c}" for c in "jihgfedcba"), "en"), ("# 7", "en")]]
    for texts in batches:
        rows = [(i, at(1), text, lang, None, at(1)) for i, (text, lang) in enumerate(texts)]
        spark.createDataFrame(rows, POST_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_until_caught_up(jobs.start_top_hashtags(
            file_stream(spark, source, POST_LOG_SCHEMA), checkpoint=f"{folder}/checkpoint",
            snapshot_path=f"{folder}/snapshots", deliver=lambda _, payload: sent.append(json.loads(payload)), trigger=UNTIL_CAUGHT_UP))
    assert sent[0] == {"#vote": 1, "#debate": 1, "#meadow": 1}
    top = latest_snapshot_rows(spark, f"{folder}/snapshots").orderBy("rank").collect()
    assert [(r["rank"], r["hashtag"], r["n_posts"]) for r in top] == [
        (1, "#vote", 2), *((i, f"#{c}", 1) for i, c in enumerate(["a", "b", "c", "d", "debate", "e", "f", "g", "h"], 2))]
