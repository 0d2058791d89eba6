import datetime as dt

from pyspark.sql import functions as F

from tidings.operators import timelines as tl

from helpers import make_regions, make_topics

T0 = dt.datetime(2026, 9, 7, 0, 0, 0, tzinfo=dt.timezone.utc)

# Made-up scored posts: (seconds after T0, region, topic, polarity).
POSTS = [(0.5, "NO", "Alpha", 1), (4.999, "NO", "Beta", -1), (5.0, "SO", "Alpha", -1), (12.0, "NO", "Alpha", 0),
         (31.0, "EA", "Gamma", 1), (31.5, "NO", "Beta", 1), (-2.0, "SO", "Gamma", 1)]


def scored(spark):
    rows = [(T0 + dt.timedelta(seconds=s), r, t, p) for s, r, t, p in POSTS]
    return spark.createDataFrame(rows, "ts timestamp, region string, topic string, polarity int")


def brute_means(posts, tick, topic, region=None):
    chosen = [p for s, r, t, p in posts if t == topic and (region is None or r == region)
              and T0 + dt.timedelta(seconds=s) < tick]
    return sum(chosen) / len(chosen) if chosen else 0.0


def test_topic_timeline_matches_brute_force(spark):
    topics = make_topics(spark)
    rows = tl.topic_timeline(scored(spark), topics, 5).collect()
    ticks = sorted({r["tick"] for r in rows})
    first, last = ticks[0], ticks[-1]
    assert first == (T0 + dt.timedelta(seconds=0)).replace(tzinfo=None)
    assert last == (T0 + dt.timedelta(seconds=35)).replace(tzinfo=None)
    assert len(ticks) == 8 and len(rows) == 8 * 3
    for r in rows:
        tick = r["tick"].replace(tzinfo=dt.timezone.utc)
        assert abs(r["sentiment"] - brute_means(POSTS, tick, r["topic"])) < 1e-12


def test_region_and_leader_timelines(spark):
    topics, regions = make_topics(spark), make_regions(spark)
    rows = tl.region_topic_timeline(scored(spark), topics, "NO", 10).collect()
    ticks = sorted({r["tick"] for r in rows})
    assert len(ticks) == 5 and all(r["region"] == "NO" for r in rows)
    for r in rows:
        tick = r["tick"].replace(tzinfo=dt.timezone.utc)
        assert abs(r["sentiment"] - brute_means(POSTS, tick, r["topic"], "NO")) < 1e-12
    leaders = {(r["tick"], r["region"]): (r["leader"], r["leader_code"])
               for r in tl.leader_timeline(scored(spark), topics, regions, 10).collect()}
    assert len(leaders) == 5 * 3
    t10 = (T0 + dt.timedelta(seconds=10)).replace(tzinfo=None)
    t40 = (T0 + dt.timedelta(seconds=40)).replace(tzinfo=None)
    assert leaders[(t10, "NO")] == ("Alpha", 0)
    assert leaders[(t10, "SO")] == ("Gamma", 2)
    assert leaders[(t40, "EA")] == ("Gamma", 2)
    assert leaders[(t10, "EA")] == (None, 3)


def test_running_totals_across_blocks(spark):
    df = spark.range(0, 10000).select((F.col("id") * 5).alias("t"), F.lit(1).alias("v"))
    out = tl.running_totals(df, [], "t", ["v"], block_rows=64, step=5).orderBy("t").collect()
    assert [r["v"] for r in out] == list(range(1, 10001))
