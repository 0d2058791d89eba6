"""Laws the results obey whatever the data: additivity, bounds, and timelines ending at the overall means."""

from pyspark.sql import functions as F

from tidings.operators.aggregates import polarity_totals
from tidings.operators.posts import scored_posts
from tidings.plans import national, regional, timelines
from tidings.sources.tables import TableSet

from helpers import as_bag


def test_totals_of_disjoint_parts_add_up(spark, sf001):
    tables = TableSet(spark, sf001)
    posts = tables.post_log
    cut = posts.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5).alias("m")).first()["m"]
    early = posts.filter(F.unix_micros("received_at") <= cut)
    late = posts.filter(F.unix_micros("received_at") > cut)

    def totals(df):
        scored = scored_posts(df, tables.topics, tables.lexicon, keep=())
        return {r["topic"]: (r["polarity_sum"], r["n_posts"]) for r in polarity_totals(scored, ["topic"]).collect()}

    whole, a, b = totals(posts), totals(early), totals(late)
    for topic, (s, n) in whole.items():
        assert (a.get(topic, (0, 0))[0] + b.get(topic, (0, 0))[0], a.get(topic, (0, 0))[1] + b.get(topic, (0, 0))[1]) == (s, n)


def test_repartitioning_does_not_change_totals(spark, sf001):
    tables = TableSet(spark, sf001)
    scored = scored_posts(tables.post_log.repartition(13, "user_location"), tables.topics, tables.lexicon, keep=())
    again = polarity_totals(scored, ["topic"])
    assert as_bag(again.collect()) == as_bag(national.topic_totals(spark, sf001).collect())


def test_means_are_bounded_and_cells_add_up(spark, sf001):
    nat = {r["topic"]: r for r in national.national_sentiment(spark, sf001).collect()}
    grid = regional.regional_sentiment(spark, sf001).collect()
    for r in list(nat.values()) + grid:
        assert -1.0 <= r["sentiment"] <= 1.0
        assert -r["n_posts"] <= r["polarity_sum"] <= r["n_posts"]
    for topic, row in nat.items():
        assert sum(c["n_posts"] for c in grid if c["topic"] == topic) <= row["n_posts"]
    for c in grid:
        if c["sentiment"] == 0.0:
            assert c["leader"] != c["topic"]


def test_last_timeline_tick_equals_the_overall_means(spark, sf001):
    line = timelines.sentiment_timeline(spark, sf001)
    last = line.join(line.agg(F.max("tick").alias("tick")), "tick", "left_semi")
    filled = national.fill_topics_report(spark, sf001)
    assert as_bag(last.select("topic", "sentiment").collect()) == as_bag(filled.collect())
    leaders = timelines.leader_timeline(spark, sf001)
    last_leaders = leaders.join(leaders.agg(F.max("tick").alias("tick")), "tick", "left_semi")
    assert as_bag(last_leaders.select("region", "leader", "leader_code").collect()) == as_bag(
        regional.region_leader(spark, sf001).collect())


def test_published_snapshots_end_at_the_national_means(spark, sf001):
    from tidings.plans import streams

    snaps = streams.publish_snapshot(spark, sf001).collect()
    keys = [(r["batch_id"], r["topic"]) for r in snaps]
    assert len(keys) == len(set(keys))
    last = max(r["batch_id"] for r in snaps)
    final = [(r["topic"], r["polarity_sum"], r["n_posts"], r["sentiment"]) for r in snaps if r["batch_id"] == last]
    assert as_bag(final) == as_bag(national.national_sentiment(spark, sf001).collect())


def test_restarted_totals_equal_batch_totals(spark, sf001):
    from tidings.plans import streams

    assert as_bag(streams.stream_checkpoint(spark, sf001).collect()) == as_bag(
        national.topic_totals(spark, sf001).collect())


def test_regional_payload_decodes_to_the_grid(spark, sf001):
    import json

    payload = regional.regional_payload(spark, sf001).select(F.to_json("payload").alias("j")).first()["j"]
    decoded = {(region, topic): float(v) for region, cells in json.loads(payload).items() for topic, v in cells.items()}
    grid = {(r["region"], r["topic"]): r["sentiment"] for r in regional.regional_sentiment(spark, sf001).collect()}
    assert decoded == grid
