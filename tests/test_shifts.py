"""Hours of changed opinion and means over authors, with expected values worked out by hand."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tidings.plans.insight import author_sentiment, hourly_shifts
from tidings.sources.tables import FEED_JSON_SCHEMA


def test_an_hour_is_compared_with_the_day_before_it(spark):
    start = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)
    # Made-up polarities: (hours after the start, polarity, number of posts).
    posts = [(0, 1, 5), (0.5, -1, 5), (23.9, 1, 10), (24, 1, 1), (24.5, 1, 15), (60, 0, 2), (61, 1, 3)]
    rows = [(start + dt.timedelta(hours=h), "Alpha", p) for h, p, n in posts for _ in range(n)]
    scored = spark.createDataFrame(rows, "ts timestamp, topic string, polarity int")
    got = hourly_shifts(scored)
    found = {int((r.at - start.timestamp()) // 3600): r for r in got.withColumn("at", F.unix_seconds("hour")).collect()}
    assert sorted(found) == [0, 23, 24, 60, 61]
    assert (found[0].sentiment, found[0].baseline, found[0].z, found[0].alert) == (0.0, None, None, False)
    assert found[23].z == pytest.approx(1 / math.sqrt(1 / 10 + 1 / 10)) and found[23].baseline == 0.0
    # Before hour 24: 15 posts at +1 and 5 at -1, a mean of 0.5 and a deviation of sqrt(0.75).
    assert found[24].n_posts == 16 and found[24].baseline == 0.5
    assert found[24].z == pytest.approx(0.5 / (math.sqrt(0.75) * math.sqrt(1 / 16 + 1 / 20)))
    assert found[60].baseline is None and found[60].z is None
    assert found[61].baseline == 0.0 and found[61].z is None and not found[61].alert
    assert [r.alert for r in hourly_shifts(scored, limit=1.5).orderBy("hour").collect()] == [False, True, True, False, False]


def test_a_busy_author_has_one_voice(spark, sf001, tmp_path):
    for table in ("topic_list", "topic_terms", "region_names", "region_aliases", "gate_fragments", "lexicon"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    topic = spark.read.parquet(f"{sf001}/topic_terms.parquet").where("term RLIKE '^[a-z]+$'").first()
    good = spark.read.parquet(f"{sf001}/lexicon.parquet").where("valence > 3 AND term RLIKE '^[a-z]+$'").first().term
    # Made-up records: one author praises four times, another is neutral once, and some have no usable name.
    said = [("Busy", good)] * 3 + [("BUSY", good), ("calm", ""), ("", good), (7, good), (None, good)]
    rows = [(i, None, json.dumps({"text": f"{topic.term} {word}", "lang": "en", "user": {"screen_name": name}}))
            for i, (name, word) in enumerate(said)]
    spark.createDataFrame(rows + rows[:2], FEED_JSON_SCHEMA).write.parquet(str(tmp_path / "feed_json.parquet"))
    got = {r.topic: tuple(r)[1:] for r in author_sentiment(spark, str(tmp_path)).collect()}
    assert got.pop(topic.topic) == (2, 5, 0.5, 0.8)
    assert set(got.values()) == {(0, 0, 0.0, 0.0)}
