import json

import pytest
from pyspark.sql import functions as F

from tidings.sources.feed import decode_feed, drop_malformed, ingest_feed, parse_posts
from tidings.sources.relay import decode_region_tag, encode_line

# Made-up feed records for the tests, including deliberately broken ones.
FEED_ROWS = [
    (1, '{"id": 11, "text": "#Alpha is good", "lang": "en", "user": {"location": "Town, NO"}}'),
    (2, "{oops"),
    (3, '{"limit": {"track": 1}}'),
    (4, '{"text": null}'),
    (5, '{"text": 5}'),
    (6, '{"text": "beta", "lang": "en"}'),
    (7, ""),
    (8, "   "),
    (9, "null"),
    (10, "[]"),
    (11, '{"text": ""}'),
    (12, '{"id": 1.5, "text": "x", "lang": ["en"], "user": {"location": 7}}'),
    (13, '{"id": "13", "text": "caf\\u00e9 \\ud83d\\udd25", "user": null}'),
    (14, "bare text"),
    (15, '{"text": {"a": 1}}'),
    (16, '{"id": 16, "text": "café 🔥", "user": "someone"}'),
    (17, '{"delete": {"status": {"id": 1}}}'),
    (18, '{"text": true}'),
    (19, '{"text": ["a"]}'),
    (1, '{"id": 11, "text": "#Alpha is good", "lang": "en", "user": {"location": "Town, NO"}}'),
]


@pytest.fixture()
def feed(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, t0 + dt.timedelta(seconds=s), v) for s, v in FEED_ROWS],
                                 "seq bigint, received_at timestamp, value string")


def test_accepted_and_rejected_partition_the_feed(spark, feed):
    accepted = sorted(r["seq"] for r in parse_posts(feed).collect())
    rejected = sorted(r["seq"] for r in drop_malformed(feed).collect())
    assert accepted == [1, 1, 6, 11, 12, 13, 16]
    assert rejected == [2, 3, 4, 5, 7, 8, 9, 10, 14, 15, 17, 18, 19]
    raw = {r["seq"]: r["value"] for r in drop_malformed(feed).collect()}
    assert raw[8] == "   " and raw[2] == "{oops"


def test_python_json_agrees_on_acceptance(spark, feed):
    def accept(v):
        try:
            o = json.loads(v)
        except ValueError:
            return False
        return isinstance(o, dict) and isinstance(o.get("text"), str)

    got = {r["seq"]: r["accepted"] for r in decode_feed(feed).collect()}
    for seq, value in FEED_ROWS:
        assert got[seq] == accept(value), value


def test_decoded_fields(spark, feed):
    rows = {r["seq"]: r for r in parse_posts(feed).collect()}
    assert rows[1]["post_id"] == 11 and rows[1]["user_location"] == "Town, NO" and rows[1]["lang"] == "en"
    assert rows[12]["post_id"] is None and rows[12]["lang"] is None and rows[12]["user_location"] is None
    assert rows[13]["post_id"] is None and rows[13]["text"] == "café 🔥"
    assert rows[16]["text"] == rows[13]["text"]          # escaped and raw non-ASCII decode alike
    assert rows[11]["text"] == ""


def test_ingest_is_idempotent(spark, feed, tmp_path):
    posts, rejects = ingest_feed(feed, str(tmp_path / "posts"), str(tmp_path / "quarantine"))
    assert sorted(r["seq"] for r in posts.collect()) == [1, 6, 11, 12, 13, 16]
    assert rejects.count() == 13
    posts, rejects = ingest_feed(feed, str(tmp_path / "posts"), str(tmp_path / "quarantine"))
    assert posts.count() == 6 and rejects.count() == 13


@pytest.mark.parametrize("value, text, region", [
    ("[video Osterholt is bad [AT]", "[video Osterholt is bad", "AT"),
    ("meadow is good", "meadow is good", None),
    (" [AT]", "", "AT"),
    ("x [at]", "x [at]", None),
    ("x [AT]  ", "x [AT]  ", None),
    ("x [ZZ]", "x", "ZZ"),
    ("[AT]", "[AT]", None),
    ("", "", None),
    ("a [b] [SAR]", "a [b]", "SAR"),
])
def test_decode_region_tag(spark, value, text, region):
    df = spark.createDataFrame([(1, value)], "line_id bigint, value string")
    row = decode_region_tag(df).first()
    assert (row["text"], row["region"]) == (text, region)


def test_encoded_lines_round_trip(spark):
    rows = [("#Alpha's [video] plan!\nok", "NO"), ("no region here", None), ("  ", "SO"), ("ends in [XY]", "EA")]
    df = spark.createDataFrame(rows, "text string, region string")
    lines = df.select("text", "region", encode_line(F.col("text"), F.col("region")).alias("value"))
    decoded = decode_region_tag(lines).collect()
    from tidings.functions.text import clean_text

    cleaned = [r["c"] for r in df.select(clean_text(F.col("text")).alias("c")).collect()]
    for row, clean in zip(decoded, cleaned):
        assert row["region"] == row["region"] and "\n" not in row["value"]
        assert row["text"] == clean
    assert [r["region"] for r in decoded] == ["NO", None, "SO", "EA"]
